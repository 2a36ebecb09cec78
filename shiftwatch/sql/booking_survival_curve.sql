WITH booked AS (
    SELECT shift_id, worker_id, greatest(floor(max(lead_time)), 0) AS entered
    FROM booking_log WHERE shift_id IS NOT NULL AND worker_id IS NOT NULL AND lead_time IS NOT NULL GROUP BY ALL
), drops AS (
    SELECT shift_id, worker_id, CASE WHEN action = 'NO_CALL_NO_SHOW' THEN 0 ELSE greatest(floor(lead_time), 0) END AS h,
           coalesce(action IN ('NO_CALL_NO_SHOW', 'WORKER_CANCEL'), false) AS fails
    FROM cancel_log WHERE action = 'NO_CALL_NO_SHOW' OR lead_time IS NOT NULL
), ends AS (
    SELECT b.shift_id, b.worker_id, entered, max(h) AS ended
    FROM booked b LEFT JOIN drops d ON d.shift_id = b.shift_id AND d.worker_id = b.worker_id AND h <= entered
    GROUP BY ALL
), judged AS (
    SELECT entered, ended, EXISTS (SELECT 1 FROM drops d WHERE d.shift_id = e.shift_id AND d.worker_id = e.worker_id
                                     AND d.h = e.ended AND d.fails) AS failed
    FROM ends e
), hours AS (
    SELECT h, (SELECT count(*) FROM judged WHERE entered >= h AND (ended IS NULL OR ended <= h)) AS standing, failed
    FROM (SELECT ended AS h, count(*) AS failed FROM judged WHERE failed GROUP BY ended)
)
SELECT CAST(h AS BIGINT) AS hours_before_start, standing, failed,
       (SELECT product(1 - g.failed / g.standing) FROM hours g WHERE g.h <= hours.h) AS hold_probability
FROM hours
