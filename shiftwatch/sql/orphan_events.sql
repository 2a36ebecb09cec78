SELECT 'booking_shift_unknown' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE shift_id NOT IN (SELECT shift_id FROM shift_log WHERE shift_id IS NOT NULL)) AS rows_failing
FROM booking_log WHERE shift_id IS NOT NULL
UNION ALL
SELECT 'cancel_shift_unknown', count(*),
       count(*) FILTER (WHERE shift_id NOT IN (SELECT shift_id FROM shift_log WHERE shift_id IS NOT NULL))
FROM cancel_log WHERE shift_id IS NOT NULL
UNION ALL
SELECT 'cancel_without_booking', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM booking_log b WHERE b.shift_id = c.shift_id AND b.worker_id = c.worker_id))
FROM cancel_log c WHERE c.shift_id IS NOT NULL AND c.worker_id IS NOT NULL
UNION ALL
SELECT 'cancel_facility_mismatch', count(*),
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM shift_log s WHERE s.shift_id = c.shift_id)
                          AND NOT EXISTS (SELECT 1 FROM shift_log s WHERE s.shift_id = c.shift_id AND s.facility_id = c.facility_id))
FROM cancel_log c WHERE c.shift_id IS NOT NULL AND c.facility_id IS NOT NULL
