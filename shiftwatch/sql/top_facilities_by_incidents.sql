WITH per_facility AS (
    SELECT facility_id, count(*) AS incidents,
           CAST(sum(CASE WHEN action = 'NO_CALL_NO_SHOW' THEN 1 ELSE 0 END) AS BIGINT) AS ncns_count,
           CAST(sum(CASE WHEN lead_time < 24 THEN 1 ELSE 0 END) AS BIGINT) AS late_cancel_count
    FROM cancel_log
    WHERE (action = 'NO_CALL_NO_SHOW' OR lead_time < 24) AND facility_id IS NOT NULL
    GROUP BY facility_id
), ranked AS (
    SELECT *, sum(incidents) OVER (ORDER BY incidents DESC, facility_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           row_number() OVER (ORDER BY incidents DESC, facility_id) AS rn
    FROM per_facility
)
SELECT facility_id, incidents, ncns_count, late_cancel_count,
       CAST((20000 * incidents + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_incidents,
       CAST((20000 * running + total) // (2 * total) AS DOUBLE) / 100 AS cumulative_pct
FROM ranked, (SELECT sum(incidents) AS total FROM per_facility) t
WHERE rn <= 50
