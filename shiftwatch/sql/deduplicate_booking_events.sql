SELECT action_id, max(shift_id) AS shift_id, max(worker_id) AS worker_id, max(created_at) AS created_at, max(lead_time) AS lead_time
FROM booking_log
WHERE action_id IS NOT NULL
GROUP BY action_id
