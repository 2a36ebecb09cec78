SELECT count(*) AS total_bookings,
       count(DISTINCT action_id) AS unique_actions,
       count(DISTINCT shift_id) AS unique_shifts_booked,
       count(DISTINCT worker_id) AS unique_hcps_booking,
       min(created_at) AS earliest_booking,
       max(created_at) AS latest_booking
FROM booking_log
