WITH affected AS (
    SELECT facility_id, count(*) AS incident_count
    FROM cancel_log
    WHERE (action = 'NO_CALL_NO_SHOW' OR lead_time < 24) AND facility_id IS NOT NULL
    GROUP BY facility_id HAVING count(*) >= 2
), completed AS (
    SELECT facility_id, sum(CAST(charge * shift_hours AS DECIMAL(38, 8))) AS gmv
    FROM shift_log WHERE verified
    GROUP BY facility_id
)
SELECT a.facility_id, a.incident_count,
       CAST(round(g.gmv, 2) AS DOUBLE) AS completed_gmv,
       CAST(round(g.gmv * 0.22, 2) AS DOUBLE) AS gmv_at_churn_risk,
       CAST(round(g.gmv * 0.22 * 0.19, 2) AS DOUBLE) AS net_revenue_at_risk
FROM affected a JOIN completed g ON a.facility_id = g.facility_id
