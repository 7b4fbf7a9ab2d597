SELECT year, region, count(*) AS n_rows, count(DISTINCT report_id) AS n_reports,
       coalesce(sum(cases), 0)::BIGINT AS total_all,
       coalesce(sum(cases) FILTER (copy_no = 1), 0)::BIGINT AS total_once,
       (total_all - total_once) / nullif(total_once, 0) * 100 AS inflation_pct
FROM (SELECT *, row_number() OVER (PARTITION BY report_id) AS copy_no FROM clean_reports)
GROUP BY year, region HAVING n_rows > n_reports
