WITH lists AS (
    SELECT request_id, coalesce(chosen_regions, (SELECT list(region) FROM region_register)) AS picks
    FROM dashboard_requests
), kept AS (
    SELECT request_id, region, min(place) AS place
    FROM lists, unnest(picks) WITH ORDINALITY picked(region, place)
    JOIN region_register USING (region)
    GROUP BY ALL
)
SELECT request_id, coalesce(len(names), 0) AS n_regions,
       CASE WHEN n_regions = (SELECT count(*) FROM region_register) THEN 'All regions'
            WHEN n_regions = 0 THEN ''
            WHEN n_regions <= 3 THEN array_to_string(names, ', ')
            ELSE array_to_string(names[:3], ', ') || ' and ' || (n_regions - 3) || ' others'
       END AS caption
FROM dashboard_requests
LEFT JOIN (SELECT request_id, list(region ORDER BY place) AS names FROM kept GROUP BY ALL)
USING (request_id)
