SELECT CASE WHEN shift_hours < 4 THEN '<4 hours'
            WHEN shift_hours < 8 THEN '4-8 hours'
            WHEN shift_hours < 12 THEN '8-12 hours'
            ELSE '12+ hours' END AS shift_length,
       count(*) AS shift_count,
       CAST(round(CAST(avg(charge) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_charge_rate,
       CAST(round(CAST(avg(shift_hours) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_shift_hours,
       CAST(round(CAST(avg(charge * shift_hours) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_shift_revenue
FROM shift_log
GROUP BY 1
