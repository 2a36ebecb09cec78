WITH grouped AS (
    SELECT CASE WHEN lead_time < 1 THEN '<1 hour'
                WHEN lead_time < 2 THEN '1-2 hours'
                WHEN lead_time < 4 THEN '2-4 hours'
                WHEN lead_time < 6 THEN '4-6 hours'
                WHEN lead_time < 12 THEN '6-12 hours'
                WHEN lead_time < 24 THEN '12-24 hours'
                WHEN lead_time < 48 THEN '24-48 hours'
                WHEN lead_time < 72 THEN '48-72 hours'
                ELSE '>72 hours' END AS booking_lead_time_bucket,
           count(*) AS num_bookings
    FROM booking_log GROUP BY 1
)
SELECT booking_lead_time_bucket, num_bookings,
       CAST((20000 * num_bookings + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_bookings
FROM grouped, (SELECT count(*) AS total FROM booking_log) t
