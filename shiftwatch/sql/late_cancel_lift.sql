WITH flagged AS (
    SELECT b.lead_time,
           EXISTS (SELECT 1 FROM cancel_log c
                   WHERE c.shift_id = b.shift_id AND c.worker_id = b.worker_id
                     AND (c.lead_time < 24 OR c.action = 'NO_CALL_NO_SHOW')) AS problem
    FROM booking_log b
), grouped AS (
    SELECT CASE WHEN lead_time < 6 THEN '<6 hours (problematic)'
                WHEN lead_time < 24 THEN '6-24 hours'
                ELSE '>24 hours' END AS booking_lead_time_category,
           count(*) AS bookings,
           CAST(sum(CASE WHEN problem THEN 1 ELSE 0 END) AS BIGINT) AS problematic_bookings
    FROM flagged GROUP BY 1
), totals AS (
    SELECT CAST(sum(bookings) AS HUGEINT) AS all_b, CAST(sum(problematic_bookings) AS HUGEINT) AS all_p FROM grouped
)
SELECT booking_lead_time_category, bookings, problematic_bookings,
       CAST((20000 * bookings + all_b) // (2 * all_b) AS DOUBLE) / 100 AS pct_of_bookings,
       CASE WHEN all_p > 0 THEN CAST((20000 * problematic_bookings + all_p) // (2 * all_p) AS DOUBLE) / 100 END AS pct_of_problematic,
       CASE WHEN all_p > 0 THEN
           CAST((200 * problematic_bookings * all_b + all_p * bookings) // (2 * all_p * bookings) AS DOUBLE) / 100
       END AS lift
FROM grouped, totals
