SELECT day, record_id, iccid, account_id, received_at FROM data_usage
WHERE received_at >= TIMESTAMP '2024-03-27 00:00:00' - INTERVAL 8 HOUR
  AND received_at < TIMESTAMP '2024-04-05 00:00:00' - INTERVAL 8 HOUR
