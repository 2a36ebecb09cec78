WITH rows_ AS (
    SELECT s.facility_id, CAST(date_trunc('month', s.start_ts) AS DATE) AS month, s.shift_id,
           (SELECT count(*) FROM cancel_log c
            WHERE c.shift_id = s.shift_id AND (c.action = 'NO_CALL_NO_SHOW' OR c.lead_time < 24)) AS inc
    FROM shift_log s
    WHERE s.facility_id IS NOT NULL AND s.start_ts IS NOT NULL
), fm AS (
    SELECT facility_id, month, sum(inc) AS incidents FROM rows_ GROUP BY facility_id, month
), last_month AS (
    SELECT CAST(date_trunc('month', max(start_ts)) AS DATE) AS lm FROM shift_log
), flagged AS (
    SELECT f.incidents >= 2 AS exposed,
           NOT EXISTS (SELECT 1 FROM fm n WHERE n.facility_id = f.facility_id
                       AND n.month = CAST(f.month + INTERVAL 1 MONTH AS DATE)) AS churned
    FROM fm f, last_month WHERE f.month <> lm
)
SELECT exposed, count(*) AS facility_months,
       count(*) FILTER (WHERE churned) AS churned_months,
       CAST((20000 * count(*) FILTER (WHERE churned) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS churn_rate
FROM flagged GROUP BY exposed
