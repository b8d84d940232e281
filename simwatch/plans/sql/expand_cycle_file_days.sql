SELECT day, CAST(datediff('day', f, day + 1) AS INTEGER) AS pos, f AS file_day
FROM (SELECT day, CAST(unnest(generate_series(CAST(start AS TIMESTAMP), CAST(day + 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS f
      FROM cyc)
