SELECT *, (year - 2019) * 12 + report_month - 1 AS month_no,
       make_date(year, report_month, 1) AS month_start
FROM clean_reports WHERE year BETWEEN 2019 AND 2023 AND report_month BETWEEN 1 AND 12
