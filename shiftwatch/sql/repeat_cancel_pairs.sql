WITH repeated AS (
    SELECT shift_id, worker_id, count(*) AS cancel_rows,
           CAST(sum(CASE WHEN action = 'NO_CALL_NO_SHOW' THEN 1 ELSE 0 END) AS BIGINT) AS ncns_rows
    FROM cancel_log WHERE shift_id IS NOT NULL AND worker_id IS NOT NULL
    GROUP BY shift_id, worker_id HAVING count(*) >= 2
)
SELECT r.shift_id, r.worker_id, r.cancel_rows, r.ncns_rows,
       (SELECT count(*) FROM booking_log b WHERE b.shift_id = r.shift_id AND b.worker_id = r.worker_id) AS booking_rows,
       r.cancel_rows * (SELECT count(*) FROM booking_log b WHERE b.shift_id = r.shift_id AND b.worker_id = r.worker_id) AS joined_rows
FROM repeated r
