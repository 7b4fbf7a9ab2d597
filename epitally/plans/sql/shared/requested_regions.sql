SELECT DISTINCT request_id, year,
       unnest(coalesce(chosen_regions, (SELECT list(DISTINCT region) FROM clean_reports))) AS region
FROM dated_requests
