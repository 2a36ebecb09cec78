SELECT action_id, max(shift_id) AS shift_id, max(worker_id) AS worker_id, max(facility_id) AS facility_id,
       max(action) AS action, max(lead_time) AS lead_time, max(created_at) AS created_at
FROM cancel_log
WHERE action_id IS NOT NULL
GROUP BY action_id
