WITH per_worker AS (
    SELECT worker_id, count(*) AS bookings, count(DISTINCT shift_id) AS shifts_booked
    FROM booking_log WHERE worker_id IS NOT NULL GROUP BY worker_id
), ranked AS (
    SELECT *, sum(bookings) OVER (ORDER BY bookings DESC, worker_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           row_number() OVER (ORDER BY bookings DESC, worker_id) AS rn
    FROM per_worker
)
SELECT worker_id, bookings, shifts_booked,
       CAST((20000 * bookings + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_bookings,
       CAST((20000 * running + total) // (2 * total) AS DOUBLE) / 100 AS cumulative_pct
FROM ranked, (SELECT count(*) AS total FROM booking_log) t
WHERE rn <= 50
