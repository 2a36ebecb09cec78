WITH pairs AS (
    SELECT c.action, CAST(s.charge * s.shift_hours AS DECIMAL(38, 8)) AS value
    FROM cancel_log c JOIN shift_log s ON c.shift_id = s.shift_id
)
SELECT action,
       count(*) AS cancel_count,
       CAST(round(sum(value) / count(value), 2) AS DOUBLE) AS avg_shift_value,
       CAST(round(sum(value), 2) AS DOUBLE) AS total_gsv_at_risk,
       CAST(round(sum(value) * 0.19, 2) AS DOUBLE) AS estimated_net_revenue_at_risk
FROM pairs
GROUP BY action
