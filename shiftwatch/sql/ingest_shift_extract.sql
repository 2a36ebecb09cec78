WITH cleaned AS (
    SELECT nullif(trim(shift_id), '') AS shift_id,
           nullif(trim(worker_id), '') AS worker_id,
           nullif(trim(facility_id), '') AS facility_id,
           nullif(trim(start), '') AS start,
           nullif(trim(shift_type), '') AS shift_type,
           nullif(trim(charge), '') AS charge,
           nullif(trim("time"), '') AS "time",
           nullif(trim(verified), '') AS verified,
           nullif(trim(deleted), '') AS deleted,
           nullif(trim(updated_at), '') AS updated_at
    FROM shift_extract
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(start, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(start, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS p_start,
           CASE WHEN regexp_full_match(regexp_replace(charge, '^\$', ''), '[+-]?(\d+(\.\d*)?|\.\d+)')
                THEN CAST(regexp_replace(charge, '^\$', '') AS DOUBLE) END AS p_charge,
           CASE WHEN regexp_full_match("time", '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST("time" AS DOUBLE) END AS p_time,
           CASE WHEN lower(verified) IN ('1', 'true') THEN TRUE WHEN lower(verified) IN ('0', 'false') THEN FALSE END AS p_verified,
           CASE WHEN lower(deleted) IN ('1', 'true') THEN TRUE WHEN lower(deleted) IN ('0', 'false') THEN FALSE END AS p_deleted,
           CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(updated_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS p_updated_at
    FROM cleaned
)
SELECT shift_id, worker_id, facility_id,
       CAST(p_start AS TIMESTAMP) AS start_ts,
       upper(shift_type) AS shift_type,
       p_charge AS charge, p_time AS shift_hours, p_verified AS verified, p_deleted AS deleted,
       CAST(p_updated_at AS TIMESTAMP) AS updated_at,
       CAST((CASE WHEN start IS NOT NULL AND p_start IS NULL THEN 1 ELSE 0 END)
          + (CASE WHEN charge IS NOT NULL AND p_charge IS NULL THEN 1 ELSE 0 END)
          + (CASE WHEN "time" IS NOT NULL AND p_time IS NULL THEN 1 ELSE 0 END)
          + (CASE WHEN verified IS NOT NULL AND p_verified IS NULL THEN 1 ELSE 0 END)
          + (CASE WHEN deleted IS NOT NULL AND p_deleted IS NULL THEN 1 ELSE 0 END)
          + (CASE WHEN updated_at IS NOT NULL AND p_updated_at IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields
FROM parsed
WHERE shift_id IS NOT NULL
