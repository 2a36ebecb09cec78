WITH joined AS (
    SELECT s.shift_type,
           CASE WHEN c.shift_id IS NOT NULL THEN 1 ELSE 0 END AS canceled,
           CASE WHEN c.action = 'NO_CALL_NO_SHOW' THEN 1 ELSE 0 END AS ncns
    FROM shift_log s LEFT JOIN cancel_log c ON s.shift_id = c.shift_id
    WHERE s.worker_id IS NOT NULL
), grouped AS (
    SELECT shift_type, count(*) AS total_shifts,
           CAST(sum(canceled) AS BIGINT) AS cancellations, CAST(sum(ncns) AS BIGINT) AS ncns_count
    FROM joined GROUP BY shift_type
)
SELECT shift_type, total_shifts, cancellations,
       CAST((20000 * cancellations + total_shifts) // (2 * total_shifts) AS DOUBLE) / 100 AS cancel_rate,
       ncns_count,
       CAST((20000 * ncns_count + total_shifts) // (2 * total_shifts) AS DOUBLE) / 100 AS ncns_rate
FROM grouped
