WITH rows_ AS (
    SELECT s.facility_id, CAST(date_trunc('month', s.start_ts) AS DATE) AS month, s.shift_id,
           (SELECT count(*) FROM cancel_log c
            WHERE c.shift_id = s.shift_id AND (c.action = 'NO_CALL_NO_SHOW' OR c.lead_time < 24)) AS inc
    FROM shift_log s
    WHERE s.facility_id IS NOT NULL AND s.start_ts IS NOT NULL
), rows_all AS (
    SELECT CAST(date_trunc('month', start_ts) AS DATE) AS month FROM shift_log
), fm AS (
    SELECT facility_id, month, count(DISTINCT shift_id) AS shifts, CAST(sum(inc) AS BIGINT) AS incidents
    FROM rows_ GROUP BY facility_id, month
), trend AS (
    SELECT f.facility_id, f.month, f.shifts, f.incidents,
           CASE WHEN f.month > (SELECT min(month) FROM rows_all) THEN CAST(coalesce((SELECT sum(p.incidents) FROM fm p
                          WHERE p.facility_id = f.facility_id
                            AND p.month = CAST(f.month - INTERVAL 1 MONTH AS DATE)), 0) AS BIGINT) END
               AS prev_month_incidents,
           CAST((SELECT sum(p.incidents) FROM fm p
                 WHERE p.facility_id = f.facility_id
                   AND p.month BETWEEN CAST(f.month - INTERVAL 2 MONTH AS DATE) AND f.month) AS BIGINT)
               AS incidents_3_months
    FROM fm f
)
SELECT facility_id, month, shifts, incidents, prev_month_incidents,
       incidents - prev_month_incidents AS incident_change, incidents_3_months,
       incidents > prev_month_incidents AS rising
FROM trend
