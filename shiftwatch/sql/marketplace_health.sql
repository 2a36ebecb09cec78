WITH joined AS (
    SELECT s.shift_id, s.worker_id, s.verified,
           CAST(s.charge * s.shift_hours AS DECIMAL(38, 8)) AS value,
           c.shift_id AS c_shift, c.action, c.lead_time
    FROM shift_log s LEFT JOIN cancel_log c ON s.shift_id = c.shift_id
), totals AS (
    SELECT count(DISTINCT shift_id) AS total_shifts_posted,
           CAST(sum(CASE WHEN worker_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS shifts_assigned,
           CAST(sum(CASE WHEN verified THEN 1 ELSE 0 END) AS BIGINT) AS shifts_completed,
           count(DISTINCT c_shift) AS shifts_canceled,
           CAST(sum(CASE WHEN action = 'NO_CALL_NO_SHOW' THEN 1 ELSE 0 END) AS BIGINT) AS ncns_count,
           CAST(sum(CASE WHEN lead_time < 24 THEN 1 ELSE 0 END) AS BIGINT) AS late_cancels,
           CAST(sum(CASE WHEN c_shift IS NOT NULL AND (lead_time < 24 OR action = 'NO_CALL_NO_SHOW') THEN 1 ELSE 0 END) AS BIGINT) AS problematic,
           sum(value) AS total_gsv,
           sum(CASE WHEN verified THEN value END) AS completed_gsv,
           sum(CASE WHEN c_shift IS NOT NULL THEN value END) AS canceled_gsv
    FROM joined
)
SELECT total_shifts_posted, shifts_assigned, shifts_completed, shifts_canceled, ncns_count, late_cancels,
       CASE WHEN shifts_assigned > 0 THEN CAST((20000 * shifts_canceled + shifts_assigned) // (2 * shifts_assigned) AS DOUBLE) / 100 END AS overall_cancel_rate,
       CASE WHEN shifts_assigned > 0 THEN CAST((20000 * problematic + shifts_assigned) // (2 * shifts_assigned) AS DOUBLE) / 100 END AS problematic_cancel_rate,
       CAST(round(total_gsv, 2) AS DOUBLE) AS total_gsv,
       CAST(round(completed_gsv, 2) AS DOUBLE) AS completed_gsv,
       CAST(round(canceled_gsv, 2) AS DOUBLE) AS canceled_gsv
FROM totals
