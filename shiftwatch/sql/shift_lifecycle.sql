WITH posted AS (
    SELECT shift_id, true AS posted,
           first(facility_id ORDER BY updated_at DESC NULLS LAST, facility_id) FILTER (facility_id IS NOT NULL)
               AS facility_id,
           first(start_ts ORDER BY updated_at DESC NULLS LAST, start_ts) FILTER (start_ts IS NOT NULL) AS start_ts,
           first(shift_type ORDER BY updated_at DESC NULLS LAST, shift_type) FILTER (shift_type IS NOT NULL)
               AS shift_type,
           first(charge ORDER BY updated_at DESC NULLS LAST, charge) FILTER (charge IS NOT NULL) AS charge,
           first(shift_hours ORDER BY updated_at DESC NULLS LAST, shift_hours) FILTER (shift_hours IS NOT NULL)
               AS shift_hours,
           coalesce(bool_or(verified), false) AS completed
    FROM shift_log WHERE shift_id IS NOT NULL GROUP BY shift_id
), booked AS (
    SELECT shift_id, count(DISTINCT action_id) + count(*) FILTER (action_id IS NULL) AS bookings,
           count(DISTINCT worker_id) AS workers_booked, min(created_at) AS first_booked_at
    FROM booking_log WHERE shift_id IS NOT NULL GROUP BY shift_id
), bad AS (
    SELECT *, coalesce(action = 'NO_CALL_NO_SHOW', false) OR coalesce(lead_time < 24, false) AS incident
    FROM cancel_log WHERE shift_id IS NOT NULL
), cancelled AS (
    SELECT shift_id, count(DISTINCT action_id) + count(*) FILTER (action_id IS NULL) AS cancels,
           count(DISTINCT action_id) FILTER (incident) + count(*) FILTER (action_id IS NULL AND incident) AS incidents,
           max(created_at) AS last_cancelled_at
    FROM bad GROUP BY shift_id
)
SELECT shift_id, coalesce(posted, false) AS posted, facility_id, start_ts, shift_type, charge, shift_hours,
       coalesce(completed, false) AS completed, coalesce(bookings, 0) AS bookings,
       coalesce(workers_booked, 0) AS workers_booked, first_booked_at, coalesce(cancels, 0) AS cancels,
       coalesce(incidents, 0) AS incidents, last_cancelled_at
FROM posted FULL JOIN booked USING (shift_id) FULL JOIN cancelled USING (shift_id)
