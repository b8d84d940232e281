, dated AS (
  SELECT *, CAST(received_at + INTERVAL 8 HOUR AS DATE) AS received_on FROM all_q WHERE received_at IS NOT NULL),
billed AS (
  SELECT *, CAST(date_trunc('month', received_on - INTERVAL 26 DAY) + INTERVAL 26 DAY AS DATE) AS cycle_start FROM dated),
ended AS (
  SELECT *, CAST(date_trunc('month', cycle_start) + INTERVAL 1 MONTH + INTERVAL 25 DAY AS DATE) AS cycle_end FROM billed)
SELECT cycle_start, cycle_end, account_id,
       CAST(sum(CASE WHEN day <= cycle_end THEN data_rounded ELSE 0 END) AS BIGINT) AS data_at_close,
       CAST(sum(CASE WHEN day > cycle_end THEN data_rounded ELSE 0 END) AS BIGINT) AS data_late,
       CAST(sum(CASE WHEN day <= cycle_end THEN sms_count ELSE 0 END) AS BIGINT) AS sms_at_close,
       CAST(sum(CASE WHEN day > cycle_end THEN sms_count ELSE 0 END) AS BIGINT) AS sms_late,
       CAST(sum(CASE WHEN day <= cycle_end THEN voice_rounded ELSE 0 END) AS BIGINT) AS voice_at_close,
       CAST(sum(CASE WHEN day > cycle_end THEN voice_rounded ELSE 0 END) AS BIGINT) AS voice_late
FROM ended GROUP BY cycle_start, cycle_end, account_id
