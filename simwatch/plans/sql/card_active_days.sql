SELECT cohort, iccid, CAST(count(DISTINCT day) AS INTEGER) AS active_days,
       count(DISTINCT CASE WHEN day BETWEEN DATE '2024-03-22' AND DATE '2024-03-28' THEN day END) = 7 AS panel_week1
FROM both_profiles GROUP BY cohort, iccid
