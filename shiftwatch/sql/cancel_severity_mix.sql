WITH classed AS (
    SELECT CASE WHEN action = 'NO_CALL_NO_SHOW' THEN 'NCNS'
                WHEN lead_time < 4 THEN 'Call-Off (<4hrs)'
                WHEN lead_time < 24 THEN 'Late Cancel (4-24hrs)'
                WHEN lead_time < 72 THEN 'Standard Cancel (24-72hrs)'
                ELSE 'Early Cancel (>72hrs)' END AS cancel_cat,
           lead_time
    FROM cancel_log
), grouped AS (
    SELECT cancel_cat, count(*) AS cancel_count, avg(lead_time) AS avg_lead_time
    FROM classed GROUP BY cancel_cat
)
SELECT cancel_cat, cancel_count,
       CAST((20000 * cancel_count + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_cancels,
       avg_lead_time
FROM grouped, (SELECT sum(cancel_count) AS total FROM grouped) t
