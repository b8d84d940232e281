SELECT day, record_id, iccid, account_id, received_at FROM data_usage
WHERE received_at >= CAST(day AS TIMESTAMP) - INTERVAL 8 HOUR AND received_at < CAST(day AS TIMESTAMP) + INTERVAL 16 HOUR
