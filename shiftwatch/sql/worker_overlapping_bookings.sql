WITH spans AS (
    SELECT shift_id, start_ts AS s, start_ts + shift_hours * INTERVAL 1 HOUR AS e
    FROM (SELECT *, row_number() OVER (PARTITION BY shift_id ORDER BY updated_at DESC NULLS LAST,
                                       start_ts DESC, shift_hours DESC) AS place
          FROM shift_log WHERE shift_id IS NOT NULL AND start_ts IS NOT NULL AND shift_hours > 0)
    WHERE place = 1
), booked AS (
    SELECT DISTINCT b.worker_id, b.shift_id, s, e
    FROM booking_log b JOIN spans USING (shift_id) WHERE b.worker_id IS NOT NULL
), clashing AS (
    SELECT DISTINCT a.worker_id, a.shift_id
    FROM booked a JOIN booked b ON a.worker_id = b.worker_id AND a.shift_id <> b.shift_id AND a.s < b.e AND b.s < a.e
), marked AS (
    SELECT worker_id, shift_id,
           (worker_id, shift_id) IN (SELECT (worker_id, shift_id) FROM clashing) AS clashes,
           EXISTS (SELECT 1 FROM cancel_log c
                   WHERE c.shift_id = booked.shift_id AND c.worker_id = booked.worker_id
                     AND (c.lead_time < 24 OR c.action = 'NO_CALL_NO_SHOW')) AS bad
    FROM booked
), sums AS (
    SELECT worker_id, count(*) AS booked_shifts, count(*) FILTER (clashes) AS overlapping_shifts,
           count(*) FILTER (clashes AND bad) AS overlapping_problematic,
           count(*) FILTER (NOT clashes AND bad) AS other_problematic
    FROM marked GROUP BY worker_id
)
SELECT *,
       CAST(round(overlapping_problematic * CAST(100 AS DECIMAL(18, 6)) / nullif(overlapping_shifts, 0), 2) AS DOUBLE)
           AS overlapping_rate,
       CAST(round(other_problematic * CAST(100 AS DECIMAL(18, 6)) / nullif(booked_shifts - overlapping_shifts, 0), 2)
            AS DOUBLE) AS other_rate
FROM sums
