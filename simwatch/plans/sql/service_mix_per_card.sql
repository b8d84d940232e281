SELECT iccid, CAST(count(DISTINCT CASE WHEN feed = 'data' THEN day END) AS INTEGER) AS data_days,
       CAST(sum(data_rounded) AS BIGINT) AS data_rounded, CAST(sum(sms_count) AS BIGINT) AS sms_count,
       CAST(sum(voice_rounded) AS BIGINT) AS voice_rounded,
       sum(voice_rounded) / (sum(data_rounded) / 1048576.0) AS voice_per_mb
FROM all_q GROUP BY iccid HAVING count(DISTINCT CASE WHEN feed = 'data' THEN day END) > 0
