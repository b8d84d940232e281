-- Card-days far above the card's own previous week of active days.
, spike_daily AS (
  SELECT iccid, day, CAST(sum(data_rounded) AS BIGINT) AS v FROM q_data GROUP BY iccid, day),
spike_stats AS (
  SELECT iccid, day, v, count(v) OVER w AS n, avg(v) OVER w AS m, stddev_pop(v) OVER w AS sd
  FROM spike_daily
  WINDOW w AS (PARTITION BY iccid ORDER BY day
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT day, iccid, v AS data_rounded, n AS baseline_days, m AS baseline_mean, sd AS baseline_stddev,
       (v - m) / sd AS z_score
FROM spike_stats WHERE n >= 3 AND sd > 0 AND (v - m) / sd >= 3
