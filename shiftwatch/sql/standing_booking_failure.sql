WITH booked AS (
    SELECT shift_id, worker_id, max(lead_time) AS lead
    FROM booking_log WHERE shift_id IS NOT NULL AND worker_id IS NOT NULL AND lead_time IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT h, lead < h AS late,
           NOT EXISTS (SELECT 1 FROM cancel_log c WHERE c.shift_id = b.shift_id AND c.worker_id = b.worker_id
                         AND c.action IS DISTINCT FROM 'NO_CALL_NO_SHOW' AND c.lead_time >= h) AS kept,
           EXISTS (SELECT 1 FROM cancel_log c WHERE c.shift_id = b.shift_id AND c.worker_id = b.worker_id
                     AND (c.action = 'NO_CALL_NO_SHOW' OR c.lead_time < h)) AS failed
    FROM booked b, (SELECT unnest([2.0, 4.0, 6.0, 12.0, 24.0]) AS h)
), sums AS (
    SELECT CAST(h AS DOUBLE) AS cutoff_hours, count(*) FILTER (NOT late AND kept) AS standing,
           count(*) FILTER (NOT late AND kept AND failed) AS standing_failed,
           count(*) FILTER (late) AS last_minute, count(*) FILTER (late AND failed) AS last_minute_failed
    FROM judged GROUP BY h
)
SELECT cutoff_hours, standing, standing_failed,
       CAST(round(standing_failed * CAST(100 AS DECIMAL(18, 6)) / nullif(standing, 0), 2) AS DOUBLE)
           AS standing_failure_rate,
       last_minute, last_minute_failed,
       CAST(round(last_minute_failed * CAST(100 AS DECIMAL(18, 6)) / nullif(last_minute, 0), 2) AS DOUBLE)
           AS last_minute_failure_rate,
       CAST(round(last_minute_failed * CAST(standing AS DECIMAL(18, 0)) / nullif(standing_failed * last_minute, 0), 2)
            AS DOUBLE) AS rate_ratio
FROM sums
