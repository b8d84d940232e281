-- Both cohorts' daily profiles, written the direct way, for the profile-derived checks.
,
flagged_profile AS (
  SELECT DISTINCT d.day, d.iccid, CASE WHEN e.account_id IS NOT NULL THEN d.day END AS snapshot_day, d.account_id,
         d.data_total, d.data_up, d.data_down, d.data_rounded,
         coalesce(s.sms_count, 0) AS sms_count, coalesce(v.voice_raw, 0) AS voice_raw,
         coalesce(v.voice_rounded, 0) AS voice_rounded,
         s.plan_id AS sms_plan_id, s.zone_id AS sms_zone_id, v.plan_id AS voice_plan_id, v.zone_id AS voice_zone_id,
         a.plan_id AS data_plan_id, a.zone_id AS data_zone_id, c.customer_name
  FROM (SELECT day, account_id, iccid, CAST(sum(data_total) AS BIGINT) AS data_total,
               CAST(sum(data_up) AS BIGINT) AS data_up, CAST(sum(data_down) AS BIGINT) AS data_down,
               CAST(sum(data_rounded) AS BIGINT) AS data_rounded
        FROM q_data WHERE account_id IN (SELECT value FROM watch_accounts) GROUP BY day, account_id, iccid) d
  JOIN q_data a ON a.day = d.day AND a.iccid = d.iccid AND a.account_id IN (SELECT value FROM watch_accounts)
  LEFT JOIN (SELECT t.day, t.iccid, t.sms_count, r.plan_id, r.zone_id
             FROM (SELECT day, account_id, iccid, CAST(count(*) AS BIGINT) AS sms_count FROM q_sms
                   WHERE account_id IN (SELECT value FROM watch_accounts) GROUP BY day, account_id, iccid) t
             JOIN q_sms r ON r.day = t.day AND r.iccid = t.iccid
                  AND r.account_id IN (SELECT value FROM watch_accounts)) s
    ON s.day = d.day AND s.iccid = d.iccid
  LEFT JOIN (SELECT t.day, t.iccid, t.voice_raw, t.voice_rounded, r.plan_id, r.zone_id
             FROM (SELECT day, account_id, iccid, CAST(sum(voice_raw) AS BIGINT) AS voice_raw,
                          CAST(sum(voice_rounded) AS BIGINT) AS voice_rounded FROM q_voice
                   WHERE account_id IN (SELECT value FROM watch_accounts) GROUP BY day, account_id, iccid) t
             JOIN q_voice r ON r.day = t.day AND r.iccid = t.iccid
                  AND r.account_id IN (SELECT value FROM watch_accounts)) v
    ON v.day = d.day AND v.iccid = d.iccid
  LEFT JOIN elig e ON e.day = d.day AND e.account_id = d.account_id
  LEFT JOIN (SELECT customer_name, operator_id FROM directory
             WHERE customer_name IN (SELECT value FROM watch_customers)) c ON c.operator_id = e.operator_id),
normal_profile AS (
  SELECT DISTINCT d.day, d.iccid, CASE WHEN e.account_id IS NOT NULL THEN d.day END AS snapshot_day, d.account_id,
         d.data_total, d.data_up, d.data_down, d.data_rounded,
         coalesce(s.sms_count, 0) AS sms_count, coalesce(v.voice_raw, 0) AS voice_raw,
         coalesce(v.voice_rounded, 0) AS voice_rounded,
         s.plan_id AS sms_plan_id, s.zone_id AS sms_zone_id, v.plan_id AS voice_plan_id, v.zone_id AS voice_zone_id,
         a.plan_id AS data_plan_id, a.zone_id AS data_zone_id, c.customer_name
  FROM (SELECT day, account_id, iccid, CAST(sum(data_total) AS BIGINT) AS data_total,
               CAST(sum(data_up) AS BIGINT) AS data_up, CAST(sum(data_down) AS BIGINT) AS data_down,
               CAST(sum(data_rounded) AS BIGINT) AS data_rounded
        FROM q_data WHERE account_id NOT IN (SELECT value FROM watch_accounts) GROUP BY day, account_id, iccid) d
  JOIN q_data a ON a.day = d.day AND a.iccid = d.iccid AND a.account_id NOT IN (SELECT value FROM watch_accounts)
  LEFT JOIN (SELECT t.day, t.iccid, t.sms_count, r.plan_id, r.zone_id
             FROM (SELECT day, account_id, iccid, CAST(count(*) AS BIGINT) AS sms_count FROM q_sms
                   WHERE account_id NOT IN (SELECT value FROM watch_accounts) GROUP BY day, account_id, iccid) t
             JOIN q_sms r ON r.day = t.day AND r.iccid = t.iccid
                  AND r.account_id NOT IN (SELECT value FROM watch_accounts)) s
    ON s.day = d.day AND s.iccid = d.iccid
  LEFT JOIN (SELECT t.day, t.iccid, t.voice_raw, t.voice_rounded, r.plan_id, r.zone_id
             FROM (SELECT day, account_id, iccid, CAST(sum(voice_raw) AS BIGINT) AS voice_raw,
                          CAST(sum(voice_rounded) AS BIGINT) AS voice_rounded FROM q_voice
                   WHERE account_id NOT IN (SELECT value FROM watch_accounts) GROUP BY day, account_id, iccid) t
             JOIN q_voice r ON r.day = t.day AND r.iccid = t.iccid
                  AND r.account_id NOT IN (SELECT value FROM watch_accounts)) v
    ON v.day = d.day AND v.iccid = d.iccid
  LEFT JOIN elig e ON e.day = d.day AND e.account_id = d.account_id
  LEFT JOIN (SELECT customer_name, operator_id FROM directory
             WHERE customer_name NOT IN (SELECT value FROM watch_customers)) c ON c.operator_id = e.operator_id),
both_profiles AS (
  SELECT 'flagged' AS cohort, * FROM flagged_profile UNION ALL SELECT 'normal' AS cohort, * FROM normal_profile),
day_sets AS (
  SELECT DISTINCT cohort, iccid, day, data_plan_id, data_zone_id, coalesce(customer_name, '0') AS customer_name,
         data_total, data_up, data_down, data_rounded, sms_count, voice_raw, voice_rounded
  FROM both_profiles)
