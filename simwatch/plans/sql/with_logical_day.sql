SELECT file_name, CAST(try_strptime(regexp_extract(file_name, '^[^_]*_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS file_date,
       CAST(try_strptime(regexp_extract(file_name, '^[^_]*_([0-9]{8})_', 1), '%Y%m%d') AS DATE) - 1 AS logical_day
FROM (SELECT DISTINCT file_name FROM data_usage_lines)
