WITH joined AS (
    SELECT s.facility_id, s.shift_id,
           CAST(s.charge * s.shift_hours AS DECIMAL(38, 8)) AS value,
           c.shift_id AS c_shift, c.action, c.lead_time
    FROM shift_log s LEFT JOIN cancel_log c ON s.shift_id = c.shift_id
), per_facility AS (
    SELECT facility_id,
           count(DISTINCT shift_id) AS total_shifts,
           sum(value) AS gmv,
           count(DISTINCT c_shift) AS cancellations,
           CAST(sum(CASE WHEN action = 'NO_CALL_NO_SHOW' THEN 1 ELSE 0 END) AS BIGINT) AS ncns_count,
           CAST(sum(CASE WHEN lead_time < 24 THEN 1 ELSE 0 END) AS BIGINT) AS late_cancel_count
    FROM joined GROUP BY facility_id
)
SELECT facility_id, total_shifts, CAST(round(gmv, 2) AS DOUBLE) AS total_gmv, cancellations, ncns_count, late_cancel_count,
       CASE WHEN total_shifts > 0 THEN CAST((20000 * cancellations + total_shifts) // (2 * total_shifts) AS DOUBLE) / 100 END AS cancel_rate,
       CASE WHEN total_shifts > 0 THEN CAST((20000 * (ncns_count + late_cancel_count) + total_shifts) // (2 * total_shifts) AS DOUBLE) / 100 END AS problematic_rate
FROM per_facility
WHERE ncns_count + late_cancel_count >= 2
