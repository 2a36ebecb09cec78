WITH per_worker AS (
    SELECT worker_id, count(*) AS n FROM cancel_log GROUP BY worker_id
), grouped AS (
    SELECT CASE WHEN n = 1 THEN '1 cancel'
                WHEN n = 2 THEN '2 cancels'
                WHEN n BETWEEN 3 AND 5 THEN '3-5 cancels'
                WHEN n BETWEEN 6 AND 10 THEN '6-10 cancels'
                ELSE '>10 cancels' END AS cancel_frequency,
           count(*) AS num_hcps,
           CAST(sum(n) AS BIGINT) AS total_cancels_from_group
    FROM per_worker GROUP BY 1
)
SELECT cancel_frequency, num_hcps, total_cancels_from_group,
       CAST((20000 * total_cancels_from_group + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_all_cancels
FROM grouped, (SELECT count(*) AS total FROM cancel_log) t
