WITH cancels AS (
    SELECT worker_id, shift_id, created_at, list(DISTINCT facility_id) FILTER (facility_id IS NOT NULL) AS places,
           bool_or(coalesce(lead_time < 24, false) OR coalesce(action = 'NO_CALL_NO_SHOW', false)) AS incident
    FROM cancel_log WHERE worker_id IS NOT NULL AND shift_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, CASE WHEN created_at - lag(created_at) OVER w < INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins
    FROM cancels WINDOW w AS (PARTITION BY worker_id ORDER BY created_at, shift_id)
), bursts AS (
    SELECT *, sum(begins) OVER (PARTITION BY worker_id ORDER BY created_at, shift_id) AS burst FROM gaps
)
SELECT worker_id, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS cancels,
       count(DISTINCT shift_id) AS shifts, len(list_distinct(flatten(list(coalesce(places, []))))) AS facilities,
       count(*) FILTER (incident) AS incidents
FROM bursts GROUP BY worker_id, burst HAVING count(DISTINCT shift_id) > 1
