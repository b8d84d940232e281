SELECT customer_name, operator_id FROM directory
