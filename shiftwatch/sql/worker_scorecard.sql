WITH joined AS (
    SELECT b.worker_id, b.shift_id, c.shift_id AS c_shift, c.action, c.lead_time
    FROM booking_log b
    LEFT JOIN cancel_log c ON b.shift_id = c.shift_id AND b.worker_id = c.worker_id
), per_worker AS (
    SELECT worker_id,
           count(DISTINCT shift_id) AS shifts_booked,
           count(DISTINCT c_shift) AS shifts_canceled,
           CAST(sum(CASE WHEN action = 'NO_CALL_NO_SHOW' THEN 1 ELSE 0 END) AS BIGINT) AS ncns_count,
           CAST(sum(CASE WHEN lead_time < 24 THEN 1 ELSE 0 END) AS BIGINT) AS late_cancel_count
    FROM joined GROUP BY worker_id
)
SELECT worker_id, shifts_booked, shifts_canceled, ncns_count, late_cancel_count,
       CASE WHEN shifts_booked > 0 THEN CAST((20000 * shifts_canceled + shifts_booked) // (2 * shifts_booked) AS DOUBLE) / 100 END AS cancel_rate,
       CASE WHEN shifts_booked > 0 THEN CAST((20000 * ncns_count + shifts_booked) // (2 * shifts_booked) AS DOUBLE) / 100 END AS ncns_rate,
       CASE WHEN shifts_booked > 0 THEN CAST((20000 * late_cancel_count + shifts_booked) // (2 * shifts_booked) AS DOUBLE) / 100 END AS late_cancel_rate
FROM per_worker
