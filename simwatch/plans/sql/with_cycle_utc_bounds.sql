SELECT day, CAST(start AS TIMESTAMP) - INTERVAL 8 HOUR AS cycle_start_utc,
       CAST(day + 1 AS TIMESTAMP) - INTERVAL 8 HOUR AS cycle_end_utc,
       strftime(CAST(start AS TIMESTAMP) - INTERVAL 8 HOUR, '%Y%m%d%H%M%S') AS cycle_start_text,
       strftime(CAST(day + 1 AS TIMESTAMP) - INTERVAL 8 HOUR, '%Y%m%d%H%M%S') AS cycle_end_text
FROM cyc
