-- Typed feeds from the line tables, for checking jobs in DuckDB.
-- Lists are 1-based here: position p of a line is f[p + 1].
WITH
data_parsed AS (
  SELECT file_name, line, string_split(line, '|') AS f,
         CAST(try_strptime(regexp_extract(file_name, '^[^_]*_([0-9]{8})_', 1), '%Y%m%d') AS DATE) - 1 AS day
  FROM data_usage_lines),
data_checked AS (
  SELECT *, CASE WHEN len(f) < 21 THEN 'short'
    WHEN NOT (coalesce(regexp_full_match(f[10], '[0-9]+') AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL, false)
          AND coalesce(regexp_full_match(f[11], '[0-9]+') AND TRY_CAST(f[11] AS BIGINT) IS NOT NULL, false)
          AND coalesce(regexp_full_match(f[14], '[0-9]+') AND TRY_CAST(f[14] AS BIGINT) IS NOT NULL, false)
          AND coalesce(regexp_full_match(f[15], '[0-9]+') AND TRY_CAST(f[15] AS BIGINT) IS NOT NULL, false)
          AND coalesce(regexp_full_match(f[16], '[0-9]+') AND TRY_CAST(f[16] AS BIGINT) IS NOT NULL, false)
          AND coalesce(regexp_full_match(f[17], '[0-9]+') AND TRY_CAST(f[17] AS BIGINT) IS NOT NULL, false))
    THEN 'bad_integer' END AS reason
  FROM data_parsed),
data_usage AS (
  SELECT day, f[1] AS record_id, f[2] AS iccid, f[5] AS account_id, f[8] AS sim_state,
         TRY_CAST(f[10] AS INTEGER) AS plan_id, TRY_CAST(f[11] AS INTEGER) AS zone_id,
         CAST(f[14] AS BIGINT) AS data_total, CAST(f[15] AS BIGINT) AS data_up,
         CAST(f[16] AS BIGINT) AS data_down, CAST(f[17] AS BIGINT) AS data_rounded,
         CAST(try_strptime(f[4], '%Y%m%d%H%M%S') AS TIMESTAMP) AS received_at
  FROM data_checked WHERE reason IS NULL),
sms_parsed AS (
  SELECT file_name, line, string_split(line, '|') AS f,
         CAST(try_strptime(regexp_extract(file_name, '^[^_]*_([0-9]{8})_', 1), '%Y%m%d') AS DATE) - 1 AS day
  FROM sms_usage_lines),
sms_checked AS (
  SELECT *, CASE WHEN len(f) < 19 THEN 'short'
    WHEN NOT (coalesce(regexp_full_match(f[10], '[0-9]+') AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL, false)
          AND coalesce(regexp_full_match(f[11], '[0-9]+') AND TRY_CAST(f[11] AS BIGINT) IS NOT NULL, false))
    THEN 'bad_integer' END AS reason
  FROM sms_parsed),
sms_usage AS (
  SELECT day, f[1] AS record_id, f[2] AS iccid, f[5] AS account_id, f[8] AS sim_state,
         TRY_CAST(f[10] AS INTEGER) AS plan_id, TRY_CAST(f[11] AS INTEGER) AS zone_id,
         CAST(1 AS BIGINT) AS sms_count,
         CAST(try_strptime(f[4], '%Y%m%d%H%M%S') AS TIMESTAMP) AS received_at
  FROM sms_checked WHERE reason IS NULL),
voice_parsed AS (
  SELECT file_name, line, string_split(line, '|') AS f,
         CAST(try_strptime(regexp_extract(file_name, '^[^_]*_([0-9]{8})_', 1), '%Y%m%d') AS DATE) - 1 AS day
  FROM voice_usage_lines),
voice_checked AS (
  SELECT *, CASE WHEN len(f) < 19 THEN 'short'
    WHEN NOT (coalesce(regexp_full_match(f[10], '[0-9]+') AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL, false)
          AND coalesce(regexp_full_match(f[11], '[0-9]+') AND TRY_CAST(f[11] AS BIGINT) IS NOT NULL, false)
          AND coalesce(regexp_full_match(f[16], '[0-9]+') AND TRY_CAST(f[16] AS BIGINT) IS NOT NULL, false)
          AND coalesce(regexp_full_match(f[17], '[0-9]+') AND TRY_CAST(f[17] AS BIGINT) IS NOT NULL, false))
    THEN 'bad_integer' END AS reason
  FROM voice_parsed),
voice_usage AS (
  SELECT day, f[1] AS record_id, f[2] AS iccid, f[5] AS account_id, f[8] AS sim_state,
         TRY_CAST(f[10] AS INTEGER) AS plan_id, TRY_CAST(f[11] AS INTEGER) AS zone_id,
         CAST(f[16] AS BIGINT) AS voice_raw, CAST(f[17] AS BIGINT) AS voice_rounded,
         CAST(try_strptime(f[4], '%Y%m%d%H%M%S') AS TIMESTAMP) AS received_at
  FROM voice_checked WHERE reason IS NULL),
snapshot_parsed AS (
  SELECT file_name, line, string_split(line, '|') AS f,
         CAST(try_strptime(regexp_extract(file_name, '^[^_]*_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS day
  FROM account_snapshot_lines),
snapshot AS (
  SELECT day, f[1] AS account_id, f[2] AS account_name, f[3] AS status, f[6] AS billable, f[7] AS operator_id
  FROM snapshot_parsed WHERE len(f) >= 7),
directory AS (
  SELECT f[1] AS customer_name, f[8] AS operator_id
  FROM (SELECT string_split(line, '|') AS f FROM customer_directory_lines) WHERE len(f) >= 8),
watch_accounts AS (SELECT DISTINCT value FROM watchlist WHERE kind = 'account' AND value IS NOT NULL),
watch_customers AS (SELECT DISTINCT value FROM watchlist WHERE kind = 'customer' AND value IS NOT NULL),
q_data AS (SELECT * FROM data_usage WHERE sim_state = '6' AND data_rounded > 0),
q_sms AS (SELECT * FROM sms_usage WHERE sim_state = '6'),
q_voice AS (SELECT * FROM voice_usage WHERE sim_state = '6' AND voice_rounded > 0),
all_q AS (
  SELECT 'data' AS feed, day, record_id, iccid, account_id, plan_id, zone_id, data_total, data_up, data_down,
         data_rounded, CAST(0 AS BIGINT) AS sms_count, CAST(0 AS BIGINT) AS voice_raw,
         CAST(0 AS BIGINT) AS voice_rounded, received_at FROM q_data
  UNION ALL
  SELECT 'sms', day, record_id, iccid, account_id, plan_id, zone_id, 0, 0, 0, 0, sms_count, 0, 0, received_at FROM q_sms
  UNION ALL
  SELECT 'voice', day, record_id, iccid, account_id, plan_id, zone_id, 0, 0, 0, 0, 0, voice_raw, voice_rounded,
         received_at FROM q_voice),
all_wf AS (
  SELECT 'data' AS feed, day, record_id, iccid, account_id, sim_state, plan_id, zone_id, received_at FROM data_usage
  UNION ALL SELECT 'sms', day, record_id, iccid, account_id, sim_state, plan_id, zone_id, received_at FROM sms_usage
  UNION ALL SELECT 'voice', day, record_id, iccid, account_id, sim_state, plan_id, zone_id, received_at
  FROM voice_usage),
elig AS (
  SELECT day, account_id, account_name, operator_id FROM snapshot
  WHERE status = 'A' AND billable = 'Y' AND starts_with(account_name, 'Company'))
