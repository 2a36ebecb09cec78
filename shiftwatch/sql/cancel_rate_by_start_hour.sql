WITH joined AS (
    SELECT CAST(hour(s.start_ts) AS INTEGER) AS start_hour,
           CASE WHEN c.shift_id IS NOT NULL THEN 1 ELSE 0 END AS canceled
    FROM shift_log s LEFT JOIN cancel_log c ON s.shift_id = c.shift_id
    WHERE s.worker_id IS NOT NULL
), grouped AS (
    SELECT start_hour, count(*) AS total_shifts, CAST(sum(canceled) AS BIGINT) AS cancellations
    FROM joined GROUP BY start_hour
)
SELECT start_hour, total_shifts, cancellations,
       CAST((20000 * cancellations + total_shifts) // (2 * total_shifts) AS DOUBLE) / 100 AS cancel_rate
FROM grouped
