SELECT day, account_id, account_name, operator_id FROM elig
