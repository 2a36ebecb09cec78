SELECT 'shift_log' AS table_name, 'shift_id' AS column_name, count(*) AS row_count, count(*) - count("shift_id") AS null_count, count(DISTINCT "shift_id") AS distinct_count FROM shift_log
UNION ALL
SELECT 'shift_log' AS table_name, 'worker_id' AS column_name, count(*) AS row_count, count(*) - count("worker_id") AS null_count, count(DISTINCT "worker_id") AS distinct_count FROM shift_log
UNION ALL
SELECT 'shift_log' AS table_name, 'facility_id' AS column_name, count(*) AS row_count, count(*) - count("facility_id") AS null_count, count(DISTINCT "facility_id") AS distinct_count FROM shift_log
UNION ALL
SELECT 'shift_log' AS table_name, 'start_ts' AS column_name, count(*) AS row_count, count(*) - count("start_ts") AS null_count, count(DISTINCT "start_ts") AS distinct_count FROM shift_log
UNION ALL
SELECT 'shift_log' AS table_name, 'shift_type' AS column_name, count(*) AS row_count, count(*) - count("shift_type") AS null_count, count(DISTINCT "shift_type") AS distinct_count FROM shift_log
UNION ALL
SELECT 'shift_log' AS table_name, 'charge' AS column_name, count(*) AS row_count, count(*) - count("charge") AS null_count, count(DISTINCT "charge") AS distinct_count FROM shift_log
UNION ALL
SELECT 'shift_log' AS table_name, 'shift_hours' AS column_name, count(*) AS row_count, count(*) - count("shift_hours") AS null_count, count(DISTINCT "shift_hours") AS distinct_count FROM shift_log
UNION ALL
SELECT 'shift_log' AS table_name, 'verified' AS column_name, count(*) AS row_count, count(*) - count("verified") AS null_count, count(DISTINCT "verified") AS distinct_count FROM shift_log
UNION ALL
SELECT 'shift_log' AS table_name, 'deleted' AS column_name, count(*) AS row_count, count(*) - count("deleted") AS null_count, count(DISTINCT "deleted") AS distinct_count FROM shift_log
UNION ALL
SELECT 'shift_log' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count("updated_at") AS null_count, count(DISTINCT "updated_at") AS distinct_count FROM shift_log
UNION ALL
SELECT 'shift_log', '*', (SELECT count(*) FROM shift_log), CAST(0 AS BIGINT), (SELECT count(*) FROM (SELECT DISTINCT * FROM shift_log))
UNION ALL
SELECT 'booking_log' AS table_name, 'action_id' AS column_name, count(*) AS row_count, count(*) - count("action_id") AS null_count, count(DISTINCT "action_id") AS distinct_count FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'shift_id' AS column_name, count(*) AS row_count, count(*) - count("shift_id") AS null_count, count(DISTINCT "shift_id") AS distinct_count FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'worker_id' AS column_name, count(*) AS row_count, count(*) - count("worker_id") AS null_count, count(DISTINCT "worker_id") AS distinct_count FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count("created_at") AS null_count, count(DISTINCT "created_at") AS distinct_count FROM booking_log
UNION ALL
SELECT 'booking_log' AS table_name, 'lead_time' AS column_name, count(*) AS row_count, count(*) - count("lead_time") AS null_count, count(DISTINCT "lead_time") AS distinct_count FROM booking_log
UNION ALL
SELECT 'booking_log', '*', (SELECT count(*) FROM booking_log), CAST(0 AS BIGINT), (SELECT count(*) FROM (SELECT DISTINCT * FROM booking_log))
UNION ALL
SELECT 'cancel_log' AS table_name, 'action_id' AS column_name, count(*) AS row_count, count(*) - count("action_id") AS null_count, count(DISTINCT "action_id") AS distinct_count FROM cancel_log
UNION ALL
SELECT 'cancel_log' AS table_name, 'shift_id' AS column_name, count(*) AS row_count, count(*) - count("shift_id") AS null_count, count(DISTINCT "shift_id") AS distinct_count FROM cancel_log
UNION ALL
SELECT 'cancel_log' AS table_name, 'worker_id' AS column_name, count(*) AS row_count, count(*) - count("worker_id") AS null_count, count(DISTINCT "worker_id") AS distinct_count FROM cancel_log
UNION ALL
SELECT 'cancel_log' AS table_name, 'facility_id' AS column_name, count(*) AS row_count, count(*) - count("facility_id") AS null_count, count(DISTINCT "facility_id") AS distinct_count FROM cancel_log
UNION ALL
SELECT 'cancel_log' AS table_name, 'action' AS column_name, count(*) AS row_count, count(*) - count("action") AS null_count, count(DISTINCT "action") AS distinct_count FROM cancel_log
UNION ALL
SELECT 'cancel_log' AS table_name, 'lead_time' AS column_name, count(*) AS row_count, count(*) - count("lead_time") AS null_count, count(DISTINCT "lead_time") AS distinct_count FROM cancel_log
UNION ALL
SELECT 'cancel_log' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count("created_at") AS null_count, count(DISTINCT "created_at") AS distinct_count FROM cancel_log
UNION ALL
SELECT 'cancel_log', '*', (SELECT count(*) FROM cancel_log), CAST(0 AS BIGINT), (SELECT count(*) FROM (SELECT DISTINCT * FROM cancel_log))
UNION ALL
SELECT 'shift_extract' AS table_name, 'shift_id' AS column_name, count(*) AS row_count, count(*) - count("shift_id") AS null_count, count(DISTINCT "shift_id") AS distinct_count FROM shift_extract
UNION ALL
SELECT 'shift_extract' AS table_name, 'worker_id' AS column_name, count(*) AS row_count, count(*) - count("worker_id") AS null_count, count(DISTINCT "worker_id") AS distinct_count FROM shift_extract
UNION ALL
SELECT 'shift_extract' AS table_name, 'facility_id' AS column_name, count(*) AS row_count, count(*) - count("facility_id") AS null_count, count(DISTINCT "facility_id") AS distinct_count FROM shift_extract
UNION ALL
SELECT 'shift_extract' AS table_name, 'start' AS column_name, count(*) AS row_count, count(*) - count("start") AS null_count, count(DISTINCT "start") AS distinct_count FROM shift_extract
UNION ALL
SELECT 'shift_extract' AS table_name, 'shift_type' AS column_name, count(*) AS row_count, count(*) - count("shift_type") AS null_count, count(DISTINCT "shift_type") AS distinct_count FROM shift_extract
UNION ALL
SELECT 'shift_extract' AS table_name, 'charge' AS column_name, count(*) AS row_count, count(*) - count("charge") AS null_count, count(DISTINCT "charge") AS distinct_count FROM shift_extract
UNION ALL
SELECT 'shift_extract' AS table_name, 'time' AS column_name, count(*) AS row_count, count(*) - count("time") AS null_count, count(DISTINCT "time") AS distinct_count FROM shift_extract
UNION ALL
SELECT 'shift_extract' AS table_name, 'verified' AS column_name, count(*) AS row_count, count(*) - count("verified") AS null_count, count(DISTINCT "verified") AS distinct_count FROM shift_extract
UNION ALL
SELECT 'shift_extract' AS table_name, 'deleted' AS column_name, count(*) AS row_count, count(*) - count("deleted") AS null_count, count(DISTINCT "deleted") AS distinct_count FROM shift_extract
UNION ALL
SELECT 'shift_extract' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count("updated_at") AS null_count, count(DISTINCT "updated_at") AS distinct_count FROM shift_extract
UNION ALL
SELECT 'shift_extract' AS table_name, 'agent_req' AS column_name, count(*) AS row_count, count(*) - count("agent_req") AS null_count, count(DISTINCT "agent_req") AS distinct_count FROM shift_extract
UNION ALL
SELECT 'shift_extract' AS table_name, 'notes' AS column_name, count(*) AS row_count, count(*) - count("notes") AS null_count, count(DISTINCT "notes") AS distinct_count FROM shift_extract
UNION ALL
SELECT 'shift_extract', '*', (SELECT count(*) FROM shift_extract), CAST(0 AS BIGINT), (SELECT count(*) FROM (SELECT DISTINCT * FROM shift_extract))
