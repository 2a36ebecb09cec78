WITH joined AS (
    SELECT b.worker_id, b.shift_id, c.shift_id AS c_shift, c.action, c.lead_time
    FROM booking_log b
    LEFT JOIN cancel_log c ON b.shift_id = c.shift_id AND b.worker_id = c.worker_id
), per_worker AS (
    SELECT worker_id,
           count(DISTINCT shift_id) AS booked,
           count(DISTINCT c_shift) AS cancelled,
           sum(CASE WHEN action = 'NO_CALL_NO_SHOW' THEN 1 ELSE 0 END) AS ncns,
           sum(CASE WHEN lead_time < 24 THEN 1 ELSE 0 END) AS late
    FROM joined GROUP BY worker_id
)
SELECT CASE WHEN booked < 5 THEN '1-4 bookings'
            WHEN booked < 10 THEN '5-9 bookings'
            WHEN booked < 20 THEN '10-19 bookings'
            WHEN booked < 50 THEN '20-49 bookings'
            ELSE '50+ bookings' END AS booking_volume,
       count(*) AS num_hcps,
       CAST(round(CAST(avg(CASE WHEN booked > 0 THEN cancelled * 100.0 / booked END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_cancel_rate,
       CAST(round(CAST(avg(CASE WHEN booked > 0 THEN late * 100.0 / booked END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_late_cancel_rate,
       CAST(round(CAST(avg(CASE WHEN booked > 0 THEN ncns * 100.0 / booked END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_ncns_rate
FROM per_worker
GROUP BY 1
