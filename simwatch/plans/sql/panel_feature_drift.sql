-- Per cohort and feature: training-week and scoring-week moments and the shift of the mean.
, drift_long AS (
  SELECT week_start, cohort, feature, CAST(value AS DOUBLE) AS value
  FROM (UNPIVOT (SELECT week_start, cohort, d1_data_total, d1_data_up, d1_data_down, d1_data_rounded, d1_sms_count, d1_voice_raw, d1_voice_rounded, d2_data_total, d2_data_up, d2_data_down, d2_data_rounded, d2_sms_count, d2_voice_raw, d2_voice_rounded, d3_data_total, d3_data_up, d3_data_down, d3_data_rounded, d3_sms_count, d3_voice_raw, d3_voice_rounded, d4_data_total, d4_data_up, d4_data_down, d4_data_rounded, d4_sms_count, d4_voice_raw, d4_voice_rounded, d5_data_total, d5_data_up, d5_data_down, d5_data_rounded, d5_sms_count, d5_voice_raw, d5_voice_rounded, d6_data_total, d6_data_up, d6_data_down, d6_data_rounded, d6_sms_count, d6_voice_raw, d6_voice_rounded, d7_data_total, d7_data_up, d7_data_down, d7_data_rounded, d7_sms_count, d7_voice_raw, d7_voice_rounded FROM week_panel_rows)
        ON d1_data_total, d1_data_up, d1_data_down, d1_data_rounded, d1_sms_count, d1_voice_raw, d1_voice_rounded, d2_data_total, d2_data_up, d2_data_down, d2_data_rounded, d2_sms_count, d2_voice_raw, d2_voice_rounded, d3_data_total, d3_data_up, d3_data_down, d3_data_rounded, d3_sms_count, d3_voice_raw, d3_voice_rounded, d4_data_total, d4_data_up, d4_data_down, d4_data_rounded, d4_sms_count, d4_voice_raw, d4_voice_rounded, d5_data_total, d5_data_up, d5_data_down, d5_data_rounded, d5_sms_count, d5_voice_raw, d5_voice_rounded, d6_data_total, d6_data_up, d6_data_down, d6_data_rounded, d6_sms_count, d6_voice_raw, d6_voice_rounded, d7_data_total, d7_data_up, d7_data_down, d7_data_rounded, d7_sms_count, d7_voice_raw, d7_voice_rounded
        INTO NAME feature VALUE value)),
drift_stats AS (
  SELECT week_start, cohort, feature, CAST(count(*) AS BIGINT) AS n, avg(value) AS m, stddev_pop(value) AS sd
  FROM drift_long GROUP BY week_start, cohort, feature)
SELECT coalesce(t.cohort, s.cohort) AS cohort, coalesce(t.feature, s.feature) AS feature,
       coalesce(t.n, 0) AS training_rows, t.m AS training_mean, t.sd AS training_stddev,
       coalesce(s.n, 0) AS scoring_rows, s.m AS scoring_mean, s.sd AS scoring_stddev,
       CASE WHEN t.sd > 0 THEN (s.m - t.m) / t.sd END AS mean_shift
FROM (SELECT * FROM drift_stats WHERE week_start = DATE '2024-03-22') t
FULL JOIN (SELECT * FROM drift_stats WHERE week_start = DATE '2024-03-29') s
  ON t.cohort = s.cohort AND t.feature = s.feature
