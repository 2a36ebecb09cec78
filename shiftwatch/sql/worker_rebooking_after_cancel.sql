WITH c AS (
    SELECT shift_id, worker_id, created_at, lead_time FROM cancel_log WHERE action = 'WORKER_CANCEL'
), b AS (
    SELECT shift_id, worker_id, created_at, lead_time FROM booking_log
    WHERE shift_id IS NOT NULL AND worker_id IS NOT NULL AND created_at IS NOT NULL
), cov AS (
    SELECT c.*,
           (SELECT max(b.created_at) FROM b
            WHERE b.shift_id = c.shift_id AND b.worker_id <> c.worker_id) AS cover_ts
    FROM c
), cov2 AS (
    SELECT cov.*,
           (SELECT max(b.lead_time) FROM b
            WHERE b.shift_id = cov.shift_id AND b.worker_id <> cov.worker_id AND b.created_at = cov.cover_ts)
               AS cover_lead,
           cov.shift_id IS NOT NULL AND cov.worker_id IS NOT NULL AND cov.created_at IS NOT NULL AS judged
    FROM cov
), f AS (
    SELECT CASE WHEN lead_time < 0 THEN 'NCNS (negative lead time)'
                WHEN lead_time < 2 THEN '0-2 hours'
                WHEN lead_time < 4 THEN '2-4 hours'
                WHEN lead_time < 8 THEN '4-8 hours'
                WHEN lead_time < 24 THEN '8-24 hours'
                WHEN lead_time < 48 THEN '24-48 hours'
                WHEN lead_time < 72 THEN '48-72 hours'
                ELSE '>72 hours' END AS notice_bucket,
           judged,
           coalesce(judged AND cover_ts > created_at, false) AS refilled,
           cover_lead
    FROM cov2
), g AS (
    SELECT notice_bucket,
           count(*) AS worker_cancels,
           count(*) FILTER (WHERE judged) AS judged_cancels,
           count(*) FILTER (WHERE refilled) AS refilled,
           CAST(round(CAST(avg(CASE WHEN refilled THEN cover_lead END) AS DECIMAL(38, 10)), 2) AS DOUBLE)
               AS avg_refill_lead_hours,
           count(*) FILTER (WHERE refilled AND cover_lead < 24) AS refilled_under_24h
    FROM f GROUP BY notice_bucket
)
SELECT notice_bucket, worker_cancels, judged_cancels, refilled,
       CASE WHEN judged_cancels > 0
            THEN CAST((20000 * refilled + judged_cancels) // (2 * judged_cancels) AS DOUBLE) / 100 END AS refill_rate,
       avg_refill_lead_hours, refilled_under_24h
FROM g
