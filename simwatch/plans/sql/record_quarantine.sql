SELECT 'DataUsage' AS feed, day, file_name, line, reason FROM data_checked WHERE reason IS NOT NULL
UNION ALL SELECT 'SMSUsage', day, file_name, line, reason FROM sms_checked WHERE reason IS NOT NULL
UNION ALL SELECT 'VoiceUsage', day, file_name, line, reason FROM voice_checked WHERE reason IS NOT NULL
UNION ALL SELECT 'AcctSnapshot', day, file_name, line, 'short' FROM snapshot_parsed WHERE len(f) < 7
