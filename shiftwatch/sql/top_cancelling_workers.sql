WITH per_worker AS (
    SELECT worker_id,
           count(*) AS total_cancels,
           CAST(sum(CASE WHEN action = 'NO_CALL_NO_SHOW' THEN 1 ELSE 0 END) AS BIGINT) AS ncns_count,
           CAST(sum(CASE WHEN lead_time < 24 THEN 1 ELSE 0 END) AS BIGINT) AS late_cancel_count
    FROM cancel_log GROUP BY worker_id
), ranked AS (
    SELECT *, sum(total_cancels) OVER (ORDER BY total_cancels DESC, worker_id ASC NULLS FIRST
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           row_number() OVER (ORDER BY total_cancels DESC, worker_id ASC NULLS FIRST) AS rn
    FROM per_worker
)
SELECT worker_id, total_cancels, ncns_count, late_cancel_count,
       CAST((20000 * total_cancels + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_all_cancels,
       CAST((20000 * running + total) // (2 * total) AS DOUBLE) / 100 AS cumulative_pct
FROM ranked, (SELECT count(*) AS total FROM cancel_log) t
WHERE rn <= 50
