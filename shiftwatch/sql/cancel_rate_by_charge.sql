WITH joined AS (
    SELECT CASE WHEN s.charge < 30 THEN '<$30/hr'
                WHEN s.charge < 40 THEN '$30-40/hr'
                WHEN s.charge < 50 THEN '$40-50/hr'
                ELSE '$50+/hr' END AS charge_bracket,
           CASE WHEN c.shift_id IS NOT NULL THEN 1 ELSE 0 END AS canceled
    FROM shift_log s LEFT JOIN cancel_log c ON s.shift_id = c.shift_id
    WHERE s.worker_id IS NOT NULL
), grouped AS (
    SELECT charge_bracket, count(*) AS total_shifts, CAST(sum(canceled) AS BIGINT) AS cancellations
    FROM joined GROUP BY charge_bracket
)
SELECT charge_bracket, total_shifts, cancellations,
       CAST((20000 * cancellations + total_shifts) // (2 * total_shifts) AS DOUBLE) / 100 AS cancel_rate
FROM grouped
