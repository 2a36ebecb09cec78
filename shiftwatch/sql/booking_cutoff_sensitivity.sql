WITH flagged AS (
    SELECT b.lead_time,
           EXISTS (SELECT 1 FROM cancel_log c
                   WHERE c.shift_id = b.shift_id AND c.worker_id = b.worker_id
                     AND (c.lead_time < 24 OR c.action = 'NO_CALL_NO_SHOW')) AS problem,
           EXISTS (SELECT 1 FROM cancel_log c
                   WHERE c.shift_id = b.shift_id AND c.worker_id = b.worker_id) AS matched
    FROM booking_log b
), cutoffs AS (
    SELECT unnest([2.0, 4.0, 6.0, 12.0, 24.0]) AS cutoff_hours
), counted AS (
    SELECT k.cutoff_hours,
           count(f.lead_time) FILTER (WHERE f.lead_time < k.cutoff_hours) AS blocked_bookings,
           count(f.lead_time) FILTER (WHERE f.lead_time < k.cutoff_hours AND f.problem) AS problematic_blocked,
           count(f.lead_time) FILTER (WHERE f.lead_time < k.cutoff_hours AND NOT f.matched) AS uncancelled_blocked
    FROM cutoffs k, flagged f
    GROUP BY k.cutoff_hours
), totals AS (
    SELECT count(*) AS all_b, count(*) FILTER (WHERE problem) AS all_p FROM flagged
)
SELECT CAST(cutoff_hours AS DOUBLE) AS cutoff_hours,
       blocked_bookings,
       CAST((20000 * blocked_bookings + all_b) // (2 * all_b) AS DOUBLE) / 100 AS pct_blocked,
       CAST((20000 * (all_b - blocked_bookings) + all_b) // (2 * all_b) AS DOUBLE) / 100 AS pct_preserved,
       problematic_blocked,
       CASE WHEN all_p > 0 THEN CAST((20000 * problematic_blocked + all_p) // (2 * all_p) AS DOUBLE) / 100 END AS pct_problematic_blocked,
       uncancelled_blocked
FROM counted, totals
