SELECT feed, day, record_id, iccid,
       CAST(datediff('day', CAST(received_at + INTERVAL 8 HOUR AS DATE), day) AS INTEGER) AS lateness_days
FROM all_wf WHERE received_at < CAST(day AS TIMESTAMP) - INTERVAL 8 HOUR
