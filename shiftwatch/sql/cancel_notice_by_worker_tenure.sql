WITH done AS (
    SELECT worker_id, shift_id, min(start_ts) AS completed_at
    FROM shift_log
    WHERE verified AND NOT coalesce(deleted, false)
      AND worker_id IS NOT NULL AND shift_id IS NOT NULL AND start_ts IS NOT NULL
    GROUP BY worker_id, shift_id
), pair AS (
    SELECT shift_id, worker_id, count(*) AS n,
           count(*) FILTER (WHERE lead_time < 24) AS late,
           count(*) FILTER (WHERE action = 'NO_CALL_NO_SHOW') AS ncns,
           count(*) FILTER (WHERE action = 'NO_CALL_NO_SHOW' OR lead_time < 24) AS inc
    FROM cancel_log
    WHERE shift_id IS NOT NULL AND worker_id IS NOT NULL
    GROUP BY shift_id, worker_id
), b AS (
    SELECT CASE WHEN bk.worker_id IS NULL OR bk.created_at IS NULL THEN NULL
                ELSE (SELECT count(*) FROM done d
                      WHERE d.worker_id = bk.worker_id AND d.completed_at < bk.created_at) END AS tenure,
           coalesce(p.n, 0) > 0 AS cancelled, coalesce(p.late, 0) > 0 AS late,
           coalesce(p.ncns, 0) > 0 AS ncns, coalesce(p.inc, 0) > 0 AS problem
    FROM booking_log bk
    LEFT JOIN pair p ON p.shift_id = bk.shift_id AND p.worker_id = bk.worker_id
), g AS (
    SELECT CASE WHEN tenure IS NULL THEN 'unknown'
                WHEN tenure < 1 THEN '0 completed'
                WHEN tenure < 5 THEN '1-4 completed'
                WHEN tenure < 10 THEN '5-9 completed'
                WHEN tenure < 25 THEN '10-24 completed'
                ELSE '25+ completed' END AS tenure_band,
           count(*) AS bookings,
           count(*) FILTER (WHERE cancelled) AS cancelled_bookings,
           count(*) FILTER (WHERE late) AS late_cancel_bookings,
           count(*) FILTER (WHERE ncns) AS ncns_bookings,
           count(*) FILTER (WHERE problem) AS problematic_bookings
    FROM b GROUP BY 1
)
SELECT tenure_band, bookings, cancelled_bookings, late_cancel_bookings, ncns_bookings, problematic_bookings,
       CAST((20000 * cancelled_bookings + bookings) // (2 * bookings) AS DOUBLE) / 100 AS cancel_rate,
       CAST((20000 * late_cancel_bookings + bookings) // (2 * bookings) AS DOUBLE) / 100 AS late_cancel_rate,
       CAST((20000 * ncns_bookings + bookings) // (2 * bookings) AS DOUBLE) / 100 AS ncns_rate,
       CAST((20000 * problematic_bookings + bookings) // (2 * bookings) AS DOUBLE) / 100 AS problematic_rate
FROM g
