SELECT b.action_id, b.shift_id, b.worker_id,
       b.lead_time AS booking_lead_time,
       c.action AS cancel_action,
       c.lead_time AS cancel_lead_time,
       CAST(CASE WHEN c.shift_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS was_canceled
FROM booking_log b
LEFT JOIN cancel_log c ON b.shift_id = c.shift_id AND b.worker_id = c.worker_id
