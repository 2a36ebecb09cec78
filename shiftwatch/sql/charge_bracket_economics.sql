SELECT CASE WHEN charge < 30 THEN '<$30/hr'
            WHEN charge < 40 THEN '$30-40/hr'
            WHEN charge < 50 THEN '$40-50/hr'
            ELSE '$50+/hr' END AS charge_bracket,
       count(*) AS shift_count,
       CAST(round(CAST(avg(charge) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_charge_rate,
       CAST(round(CAST(avg(shift_hours) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_shift_hours,
       CAST(round(CAST(avg(charge * shift_hours) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_shift_revenue
FROM shift_log
GROUP BY 1
