SELECT worker_id, count(*) AS estimated_cancels,
       CAST((20000 * count(*) + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_all_cancels
FROM cancel_log, (SELECT count(*) AS total FROM cancel_log) t
WHERE worker_id IS NOT NULL
GROUP BY worker_id, total
HAVING count(*) * 100 >= total
