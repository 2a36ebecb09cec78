WITH joined AS (
    SELECT b.lead_time AS booking_lead,
           CASE WHEN c.shift_id IS NOT NULL THEN 1 ELSE 0 END AS was_canceled,
           CASE WHEN c.action = 'NO_CALL_NO_SHOW' THEN 1 ELSE 0 END AS is_ncns,
           CASE WHEN c.lead_time < 24 THEN 1 ELSE 0 END AS is_late
    FROM booking_log b
    LEFT JOIN cancel_log c ON b.shift_id = c.shift_id AND b.worker_id = c.worker_id
), grouped AS (
    SELECT CASE WHEN booking_lead < 2 THEN '<2 hours'
                WHEN booking_lead < 4 THEN '2-4 hours'
                WHEN booking_lead < 6 THEN '4-6 hours'
                WHEN booking_lead < 12 THEN '6-12 hours'
                WHEN booking_lead < 24 THEN '12-24 hours'
                WHEN booking_lead < 48 THEN '24-48 hours'
                WHEN booking_lead < 72 THEN '48-72 hours'
                ELSE '>72 hours' END AS booking_lead_time_bucket,
           count(*) AS total_bookings,
           CAST(sum(was_canceled) AS BIGINT) AS total_cancels,
           CAST(sum(is_ncns) AS BIGINT) AS ncns_count,
           CAST(sum(is_late) AS BIGINT) AS late_cancels
    FROM joined GROUP BY 1
)
SELECT booking_lead_time_bucket, total_bookings, total_cancels,
       CAST((20000 * total_cancels + total_bookings) // (2 * total_bookings) AS DOUBLE) / 100 AS cancel_rate,
       ncns_count,
       CAST((20000 * ncns_count + total_bookings) // (2 * total_bookings) AS DOUBLE) / 100 AS ncns_rate,
       late_cancels,
       CAST((20000 * late_cancels + total_bookings) // (2 * total_bookings) AS DOUBLE) / 100 AS late_cancel_rate
FROM grouped
