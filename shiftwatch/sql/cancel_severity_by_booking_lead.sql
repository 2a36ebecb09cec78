WITH grouped AS (
    SELECT CASE WHEN b.lead_time < 2 THEN '<2 hours'
                WHEN b.lead_time < 4 THEN '2-4 hours'
                WHEN b.lead_time < 6 THEN '4-6 hours'
                WHEN b.lead_time < 12 THEN '6-12 hours'
                WHEN b.lead_time < 24 THEN '12-24 hours'
                WHEN b.lead_time < 48 THEN '24-48 hours'
                WHEN b.lead_time < 72 THEN '48-72 hours'
                ELSE '>72 hours' END AS booking_lead_time_bucket,
           CASE WHEN c.action = 'NO_CALL_NO_SHOW' THEN 'NCNS'
                WHEN c.lead_time < 4 THEN 'Call-Off (<4hrs)'
                WHEN c.lead_time < 24 THEN 'Late Cancel (4-24hrs)'
                WHEN c.lead_time < 72 THEN 'Standard Cancel (24-72hrs)'
                ELSE 'Early Cancel (>72hrs)' END AS cancel_cat,
           count(*) AS pairs
    FROM booking_log b
    JOIN cancel_log c ON b.shift_id = c.shift_id AND b.worker_id = c.worker_id
    GROUP BY 1, 2
)
SELECT booking_lead_time_bucket, cancel_cat, pairs,
       CAST((20000 * pairs + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_pairs
FROM grouped, (SELECT sum(pairs) AS total FROM grouped) t
