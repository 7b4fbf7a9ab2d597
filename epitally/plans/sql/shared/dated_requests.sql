SELECT *, coalesce(chosen_year, (SELECT max(tahun) FROM case_reports)) AS year
FROM dashboard_requests
