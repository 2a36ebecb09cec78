WITH affected AS (
    SELECT facility_id
    FROM cancel_log
    WHERE (action = 'NO_CALL_NO_SHOW' OR lead_time < 24) AND facility_id IS NOT NULL
    GROUP BY facility_id HAVING count(*) >= 2
), completed AS (
    SELECT facility_id, sum(CAST(charge * shift_hours AS DECIMAL(38, 8))) AS gmv, count(*) AS shifts
    FROM shift_log WHERE verified
    GROUP BY facility_id
)
SELECT count(*) AS affected_facilities,
       CAST(round(sum(gmv), 2) AS DOUBLE) AS total_gmv_at_risk,
       CAST(round(sum(gmv) / count(gmv), 2) AS DOUBLE) AS avg_gmv_per_facility,
       CAST(sum(shifts) AS BIGINT) AS total_shifts_from_affected_facilities
FROM affected a JOIN completed g ON a.facility_id = g.facility_id
