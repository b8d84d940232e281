, told AS (
  SELECT 'DataUsage' AS feed, day, f, reason, f[17] AS rounded FROM data_checked
  UNION ALL SELECT 'SMSUsage', day, f, reason, '1' FROM sms_checked
  UNION ALL SELECT 'VoiceUsage', day, f, reason, f[17] FROM voice_checked),
alone AS (
  SELECT feed, day, f[2] AS iccid, f[5] IN (SELECT value FROM watch_accounts) AS flagged,
         CASE WHEN reason IS NOT NULL THEN reason WHEN f[8] <> '6' THEN 'other_state'
              WHEN CAST(rounded AS BIGINT) = 0 THEN 'zero_rounded' ELSE 'profiled' END AS fate,
         CASE WHEN reason IS NULL THEN CAST(rounded AS BIGINT) END AS usage
  FROM told)
SELECT feed, day,
       CASE WHEN fate = 'profiled' AND NOT EXISTS (
         SELECT 1 FROM alone d WHERE d.feed = 'DataUsage' AND d.fate = 'profiled' AND d.day = a.day
           AND d.iccid = a.iccid AND d.flagged = a.flagged) THEN 'no_data_usage' ELSE fate END AS fate,
       count(*) AS lines, CAST(sum(usage) AS BIGINT) AS usage
FROM alone a GROUP BY ALL
