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
), candidates AS (
    SELECT shift_id, worker_id, facility_id, start_ts, shift_type, charge, shift_hours, verified, deleted, updated_at, 0 AS source
    FROM shift_log WHERE shift_id IS NOT NULL
    UNION ALL
    SELECT shift_id, worker_id, facility_id, CAST(p_start AS TIMESTAMP), upper(shift_type), p_charge, p_time,
           p_verified, p_deleted, CAST(p_updated_at AS TIMESTAMP), 1
    FROM parsed WHERE shift_id IS NOT NULL
)
SELECT shift_id, worker_id, facility_id, start_ts, shift_type, charge, shift_hours, verified, deleted, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY shift_id
        ORDER BY updated_at DESC NULLS LAST, source DESC, worker_id DESC NULLS LAST, facility_id DESC NULLS LAST,
                 start_ts DESC NULLS LAST, shift_type DESC NULLS LAST, charge DESC NULLS LAST,
                 shift_hours DESC NULLS LAST, verified DESC NULLS LAST, deleted DESC NULLS LAST) AS rn
    FROM candidates
)
WHERE rn = 1
