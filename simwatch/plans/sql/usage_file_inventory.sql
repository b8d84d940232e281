SELECT feed, file_date, CASE WHEN feed = 'AcctSnapshot' THEN file_date ELSE file_date - 1 END AS logical_day,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS lines
FROM (
  SELECT split_part(file_name, '_', 3) AS feed,
         CAST(try_strptime(regexp_extract(file_name, '^[^_]*_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS file_date,
         file_name
  FROM (SELECT file_name FROM data_usage_lines UNION ALL SELECT file_name FROM sms_usage_lines
        UNION ALL SELECT file_name FROM voice_usage_lines UNION ALL SELECT file_name FROM account_snapshot_lines))
GROUP BY feed, file_date
