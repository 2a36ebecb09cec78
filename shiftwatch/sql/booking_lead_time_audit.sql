WITH latest AS (
    SELECT shift_id, start_ts FROM (
        SELECT *, row_number() OVER (
            PARTITION BY shift_id
            ORDER BY updated_at DESC NULLS LAST, worker_id DESC NULLS LAST, facility_id DESC NULLS LAST,
                     start_ts DESC NULLS LAST, shift_type DESC NULLS LAST, charge DESC NULLS LAST,
                     shift_hours DESC NULLS LAST, verified DESC NULLS LAST, deleted DESC NULLS LAST) AS rn
        FROM shift_log WHERE shift_id IS NOT NULL)
    WHERE rn = 1
), derived AS (
    SELECT b.action_id, b.shift_id, b.created_at, b.lead_time,
           date_diff('microsecond', b.created_at, l.start_ts) / 3600000000.0 AS derived_lead_time
    FROM booking_log b JOIN latest l ON b.shift_id = l.shift_id
    WHERE b.lead_time IS NOT NULL AND b.created_at IS NOT NULL AND l.start_ts IS NOT NULL
)
SELECT action_id, shift_id, created_at, lead_time, derived_lead_time, lead_time - derived_lead_time AS difference
FROM derived
WHERE abs(lead_time - derived_lead_time) > 0.01
