SELECT day, CAST(datediff('day', c, day) AS INTEGER) AS pos, c AS covered_day
FROM (SELECT day, CAST(unnest(generate_series(date_trunc('month', day), day, INTERVAL 1 DAY)) AS DATE) AS c FROM days)
