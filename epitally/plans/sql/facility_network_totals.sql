WITH RECURSIVE own AS (
    SELECT facility_id, coalesce(sum(jumlah_kasus), 0)::BIGINT AS cases
    FROM facilities LEFT JOIN case_reports USING (facility_id) GROUP BY ALL
), beneath(head, facility_id) AS (
    SELECT facility_id, facility_id FROM facilities
    UNION
    SELECT head, f.facility_id FROM beneath JOIN facilities f ON f.parent_id = beneath.facility_id
)
SELECT head AS facility_id, count(*) AS n_facilities,
       max(cases) FILTER (beneath.facility_id = head) AS own_cases,
       sum(cases)::BIGINT AS network_cases
FROM beneath JOIN own USING (facility_id) GROUP BY head
