SELECT count(*) AS total_shifts,
       count(DISTINCT shift_id) AS unique_shifts,
       count(DISTINCT worker_id) AS unique_hcps,
       count(DISTINCT facility_id) AS unique_facilities,
       min(start_ts) AS earliest_shift,
       max(start_ts) AS latest_shift,
       CAST(sum(CASE WHEN verified THEN 1 ELSE 0 END) AS BIGINT) AS verified_shifts,
       CAST(sum(CASE WHEN deleted THEN 1 ELSE 0 END) AS BIGINT) AS deleted_shifts
FROM shift_log
