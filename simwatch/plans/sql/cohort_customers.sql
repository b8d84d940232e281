SELECT CASE WHEN customer_name IN (SELECT value FROM watch_customers) THEN 'flagged' ELSE 'normal' END AS cohort,
       customer_name, operator_id
FROM directory
