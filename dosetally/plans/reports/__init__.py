"""The three published reports: doses per site, doses given to women, and coverage by zone.

``site_rate``, ``women_stats`` and ``top_coverage`` each define an aggregation of the large input
and a cheap final transformation. ``from_files`` and ``from_tables`` run them as end-to-end jobs.
"""
