WITH per_worker AS (
    SELECT worker_id, count(*) AS n FROM cancel_log WHERE worker_id IS NOT NULL GROUP BY worker_id
), hist AS (
    SELECT n AS cancels_per_worker, count(*) AS workers FROM per_worker GROUP BY n
), totals AS (
    SELECT count(*) AS tw, sum(n) AS tc FROM per_worker
)
SELECT h.cancels_per_worker, h.workers,
       CAST((20000 * (SELECT count(*) FROM per_worker p WHERE p.n >= h.cancels_per_worker) + tw) // (2 * tw) AS DOUBLE) / 100 AS cum_pct_workers,
       CAST((20000 * (SELECT sum(n) FROM per_worker p WHERE p.n >= h.cancels_per_worker) + tc) // (2 * tc) AS DOUBLE) / 100 AS cum_pct_cancels
FROM hist h, totals
