-- Lines with at least each feed's minimum number of '|'-separated fields.
SELECT 'data' AS feed, file_name, line FROM data_parsed WHERE len(f) >= 21
UNION ALL SELECT 'sms', file_name, line FROM sms_parsed WHERE len(f) >= 19
UNION ALL SELECT 'voice', file_name, line FROM voice_parsed WHERE len(f) >= 19
UNION ALL SELECT 'account', file_name, line FROM account_snapshot_lines WHERE len(string_split(line, '|')) >= 7
UNION ALL SELECT 'customer', file_name, line FROM customer_directory_lines WHERE len(string_split(line, '|')) >= 8
