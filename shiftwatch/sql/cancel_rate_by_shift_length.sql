WITH joined AS (
    SELECT CASE WHEN s.shift_hours < 4 THEN '<4 hours'
                WHEN s.shift_hours < 8 THEN '4-8 hours'
                WHEN s.shift_hours < 12 THEN '8-12 hours'
                ELSE '12+ hours' END AS shift_length,
           CASE WHEN c.shift_id IS NOT NULL THEN 1 ELSE 0 END AS canceled,
           CASE WHEN c.lead_time < 24 THEN 1 ELSE 0 END AS late
    FROM shift_log s LEFT JOIN cancel_log c ON s.shift_id = c.shift_id
    WHERE s.worker_id IS NOT NULL
), grouped AS (
    SELECT shift_length, count(*) AS total_shifts,
           CAST(sum(canceled) AS BIGINT) AS cancellations, CAST(sum(late) AS BIGINT) AS late
    FROM joined GROUP BY shift_length
)
SELECT shift_length, total_shifts, cancellations,
       CAST((20000 * cancellations + total_shifts) // (2 * total_shifts) AS DOUBLE) / 100 AS cancel_rate,
       CAST((20000 * late + total_shifts) // (2 * total_shifts) AS DOUBLE) / 100 AS late_cancel_rate
FROM grouped
