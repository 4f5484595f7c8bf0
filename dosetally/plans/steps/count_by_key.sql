SELECT region_name, count(*) AS n_sites FROM vaccination_sites GROUP BY ALL
