WITH versions AS (
    SELECT DISTINCT * FROM shift_log WHERE shift_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT v.*,
       (SELECT min(w.updated_at) FROM versions w WHERE w.shift_id = v.shift_id AND w.updated_at > v.updated_at) AS valid_to,
       (SELECT min(w.updated_at) FROM versions w WHERE w.shift_id = v.shift_id AND w.updated_at > v.updated_at) IS NULL AS is_current
FROM versions v
