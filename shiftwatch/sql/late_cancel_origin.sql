WITH grouped AS (
    SELECT CASE WHEN b.lead_time < 6 THEN '<6 hours (problematic)'
                WHEN b.lead_time < 24 THEN '6-24 hours'
                ELSE '>24 hours' END AS booking_lead_time_category,
           count(*) AS late_cancel_count
    FROM booking_log b
    JOIN cancel_log c ON b.shift_id = c.shift_id AND b.worker_id = c.worker_id
    WHERE c.lead_time < 24 OR c.action = 'NO_CALL_NO_SHOW'
    GROUP BY 1
)
SELECT booking_lead_time_category, late_cancel_count,
       CAST((20000 * late_cancel_count + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_late_cancels
FROM grouped, (SELECT sum(late_cancel_count) AS total FROM grouped) t
