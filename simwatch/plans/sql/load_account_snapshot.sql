SELECT day, account_id, account_name, status, billable, operator_id FROM snapshot
