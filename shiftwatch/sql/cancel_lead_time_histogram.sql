WITH grouped AS (
    SELECT CASE WHEN lead_time < 0 THEN 'NCNS (negative lead time)'
                WHEN lead_time < 2 THEN '0-2 hours'
                WHEN lead_time < 4 THEN '2-4 hours'
                WHEN lead_time < 8 THEN '4-8 hours'
                WHEN lead_time < 24 THEN '8-24 hours'
                WHEN lead_time < 48 THEN '24-48 hours'
                WHEN lead_time < 72 THEN '48-72 hours'
                ELSE '>72 hours' END AS lead_time_bucket,
           count(*) AS cancellations
    FROM cancel_log
    WHERE action = 'WORKER_CANCEL'
    GROUP BY 1
)
SELECT lead_time_bucket, cancellations,
       CAST((20000 * cancellations + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_total
FROM grouped, (SELECT sum(cancellations) AS total FROM grouped) t
