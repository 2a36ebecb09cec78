WITH per_facility AS (
    SELECT facility_id, count(*) AS n
    FROM cancel_log
    WHERE action = 'NO_CALL_NO_SHOW' OR lead_time < 24
    GROUP BY facility_id
), grouped AS (
    SELECT CASE WHEN n = 1 THEN '1 incident'
                WHEN n = 2 THEN '2 incidents'
                WHEN n BETWEEN 3 AND 5 THEN '3-5 incidents'
                WHEN n BETWEEN 6 AND 10 THEN '6-10 incidents'
                ELSE '>10 incidents' END AS incident_frequency,
           count(*) AS num_facilities
    FROM per_facility GROUP BY 1
)
SELECT incident_frequency, num_facilities,
       CASE WHEN posting > 0 THEN CAST((20000 * num_facilities + posting) // (2 * posting) AS DOUBLE) / 100 END AS pct_of_all_facilities
FROM grouped, (SELECT count(DISTINCT facility_id) AS posting FROM shift_log) t
