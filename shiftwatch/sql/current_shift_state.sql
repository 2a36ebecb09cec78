SELECT shift_id, worker_id, facility_id, start_ts, shift_type, charge, shift_hours, verified, deleted, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY shift_id
        ORDER BY updated_at DESC NULLS LAST, worker_id DESC NULLS LAST, facility_id DESC NULLS LAST,
                 start_ts DESC NULLS LAST, shift_type DESC NULLS LAST, charge DESC NULLS LAST,
                 shift_hours DESC NULLS LAST, verified DESC NULLS LAST, deleted DESC NULLS LAST) AS rn
    FROM shift_log
    WHERE shift_id IS NOT NULL
)
WHERE rn = 1
