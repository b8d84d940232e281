, days AS (SELECT DISTINCT day FROM data_parsed WHERE day IS NOT NULL),
cyc AS (SELECT day, CASE WHEN day(day) >= 27 THEN make_date(year(day), month(day), 27)
                         ELSE CAST(make_date(year(day), month(day), 27) - INTERVAL 1 MONTH AS DATE) END AS start
        FROM days)
