SELECT action,
       count(*) AS cancel_count,
       CAST(round(CAST(avg(lead_time) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_lead_time_hours,
       count(DISTINCT worker_id) AS unique_hcps,
       count(DISTINCT facility_id) AS unique_facilities_affected
FROM cancel_log
GROUP BY action
