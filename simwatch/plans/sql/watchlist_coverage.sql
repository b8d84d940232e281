-- Reach of every watchlist entry, counted entry by entry.
, cov_ops AS (
  SELECT DISTINCT w.entry_id, d.operator_id FROM watchlist w JOIN directory d
  ON w.kind = 'customer' AND d.customer_name = w.value),
cov_accounts AS (
  SELECT entry_id, value AS account_id FROM watchlist WHERE kind = 'account' AND value IS NOT NULL
  UNION
  SELECT o.entry_id, s.account_id FROM cov_ops o JOIN snapshot s ON s.operator_id = o.operator_id),
cov_usage AS (
  SELECT a.entry_id, q.account_id, q.iccid FROM cov_accounts a JOIN all_q q ON q.account_id = a.account_id)
SELECT w.entry_id, w.kind, w.value,
       CASE WHEN w.kind = 'customer' THEN
         (SELECT count(*) FROM cov_ops o WHERE o.entry_id = w.entry_id) END AS operator_ids,
       CASE WHEN w.kind = 'customer' THEN
         (SELECT count(DISTINCT d.customer_name) FROM directory d
          WHERE lower(d.customer_name) = lower(w.value) AND d.customer_name <> w.value) END AS case_variant_names,
       (SELECT count(DISTINCT u.account_id) FROM cov_usage u WHERE u.entry_id = w.entry_id) AS accounts,
       (SELECT count(DISTINCT u.iccid) FROM cov_usage u WHERE u.entry_id = w.entry_id) AS cards,
       (SELECT count(*) FROM cov_usage u WHERE u.entry_id = w.entry_id) AS records
FROM watchlist w
