SELECT feed, day, split_part(line, '|', 1) AS record_id, copies
FROM (SELECT feed, day, line, CAST(count(*) AS BIGINT) AS copies
      FROM (SELECT 'data' AS feed, day, line FROM data_parsed UNION ALL SELECT 'sms', day, line FROM sms_parsed
            UNION ALL SELECT 'voice', day, line FROM voice_parsed)
      GROUP BY feed, day, line HAVING count(*) > 1)
