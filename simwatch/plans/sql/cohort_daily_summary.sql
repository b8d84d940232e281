SELECT r.day, r.cohort, r.profile_rows, r.cards, r.accounts, v.data_rounded
FROM (SELECT day, cohort, CAST(count(*) AS BIGINT) AS profile_rows, CAST(count(DISTINCT iccid) AS BIGINT) AS cards,
             CAST(count(DISTINCT account_id) AS BIGINT) AS accounts FROM both_profiles GROUP BY day, cohort) r
JOIN (SELECT day, cohort, CAST(sum(data_rounded) AS BIGINT) AS data_rounded
      FROM (SELECT DISTINCT day, cohort, account_id, iccid, data_rounded FROM both_profiles) GROUP BY day, cohort) v
  ON v.day = r.day AND v.cohort = r.cohort
