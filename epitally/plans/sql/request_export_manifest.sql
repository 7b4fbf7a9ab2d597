WITH slices AS (
    SELECT request_id, sum(n)::BIGINT AS n_rows, list(region ORDER BY region) AS regions
    FROM requested_regions
    JOIN (SELECT year, region, count(*) AS n FROM clean_reports GROUP BY ALL) USING (year, region)
    GROUP BY ALL
)
SELECT request_id,
       format('cases_{}_filtered_{}.{}', year, strftime(requested_at, '%Y%m%d'), ending)
           AS file_name,
       n_rows, min(request_id) OVER (PARTITION BY ending, year, regions) AS same_as
FROM dated_requests JOIN slices USING (request_id)
JOIN (VALUES ('csv', 'csv'), ('excel', 'xlsx'), ('json', 'json')) formats(name, ending)
ON name = lower(export_format)
