WITH shifts AS (
    SELECT shift_id,
           first(shift_type ORDER BY updated_at DESC NULLS LAST, shift_type) FILTER (shift_type IS NOT NULL) AS type,
           first(shift_hours ORDER BY updated_at DESC NULLS LAST, shift_hours) FILTER (shift_hours IS NOT NULL) AS hours,
           first(charge ORDER BY updated_at DESC NULLS LAST, charge) FILTER (charge IS NOT NULL) AS charge,
           first(start_ts ORDER BY updated_at DESC NULLS LAST, start_ts) FILTER (start_ts IS NOT NULL) AS start_ts
    FROM shift_log WHERE shift_id IS NOT NULL GROUP BY shift_id
), rows AS (
    SELECT type, CASE WHEN hours < 4 THEN 0 WHEN hours < 8 THEN 1 WHEN hours < 12 THEN 2 ELSE 3 END AS length,
           CASE WHEN charge < 30 THEN 0 WHEN charge < 40 THEN 1 WHEN charge < 50 THEN 2 ELSE 3 END AS charge,
           dayofweek(start_ts) AS weekday, hour(start_ts) AS start_hour, b.worker_id AS worker,
           coalesce(b.lead_time < 6, false) AS late,
           EXISTS (SELECT 1 FROM cancel_log c
                   WHERE c.shift_id = b.shift_id AND c.worker_id = b.worker_id
                     AND (c.lead_time < 24 OR c.action = 'NO_CALL_NO_SHOW')) AS bad
    FROM booking_log b JOIN shifts USING (shift_id)
), traits AS (
    SELECT late, bad, unnest([
        {'control': 'none', 'stratum': ''},
        {'control': 'shift_type', 'stratum': CAST(row(type) AS VARCHAR)},
        {'control': 'shift_length', 'stratum': CAST(row(length) AS VARCHAR)},
        {'control': 'charge', 'stratum': CAST(row(charge) AS VARCHAR)},
        {'control': 'weekday', 'stratum': CAST(row(weekday) AS VARCHAR)},
        {'control': 'start_hour', 'stratum': CAST(row(start_hour) AS VARCHAR)},
        {'control': 'worker', 'stratum': CAST(row(worker) AS VARCHAR)},
        {'control': 'all', 'stratum': CAST(row(type, length, charge, weekday, start_hour, worker) AS VARCHAR)}
    ]) AS t
    FROM rows
), strata AS (
    SELECT t.control AS control, count(*) FILTER (late) AS n, count(*) FILTER (NOT late) AS m,
           count(*) FILTER (late AND bad) AS a, count(*) FILTER (NOT late AND bad) AS b
    FROM traits GROUP BY t.control, t.stratum
)
SELECT control, count(*) AS strata, sum(a * m / (n + m)) / nullif(sum(b * n / (n + m)), 0) AS risk_ratio
FROM strata GROUP BY control
