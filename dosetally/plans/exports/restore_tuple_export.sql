SELECT * FROM vaccination_sites
