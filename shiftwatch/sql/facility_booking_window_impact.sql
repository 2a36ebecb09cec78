WITH versions AS (
    SELECT shift_id, facility_id,
           row_number() OVER (PARTITION BY shift_id ORDER BY updated_at DESC NULLS LAST, facility_id) AS place
    FROM shift_log
    WHERE shift_id IS NOT NULL AND facility_id IS NOT NULL
), marked AS (
    SELECT v.facility_id, b.shift_id, b.worker_id, coalesce(b.lead_time < 6, false) AS blocked,
           EXISTS (SELECT 1 FROM cancel_log c
                   WHERE c.shift_id = b.shift_id AND c.worker_id = b.worker_id
                     AND (c.lead_time < 24 OR c.action = 'NO_CALL_NO_SHOW')) AS problematic
    FROM booking_log b JOIN versions v ON v.shift_id = b.shift_id AND v.place = 1
), late_only AS (
    SELECT facility_id, shift_id, worker_id FROM marked GROUP BY ALL HAVING bool_and(blocked)
), lost AS (
    SELECT l.facility_id, count(DISTINCT l.shift_id) AS lost_shifts
    FROM late_only l JOIN shift_log s ON s.shift_id = l.shift_id AND s.worker_id = l.worker_id AND s.verified
    GROUP BY l.facility_id
), sums AS (
    SELECT facility_id, count(*) AS bookings, count(*) FILTER (blocked) AS blocked_bookings,
           count(*) FILTER (problematic) AS problematic_bookings,
           count(*) FILTER (problematic AND blocked) AS problematic_blocked
    FROM marked GROUP BY facility_id
)
SELECT facility_id, bookings, blocked_bookings,
       CAST(round(blocked_bookings * CAST(100 AS DECIMAL(18, 6)) / bookings, 2) AS DOUBLE) AS pct_blocked,
       problematic_bookings, problematic_blocked,
       CAST(round(problematic_blocked * CAST(100 AS DECIMAL(18, 6)) / nullif(problematic_bookings, 0), 2) AS DOUBLE)
           AS pct_problematic_blocked,
       coalesce(lost_shifts, 0) AS lost_shifts
FROM sums LEFT JOIN lost USING (facility_id)
