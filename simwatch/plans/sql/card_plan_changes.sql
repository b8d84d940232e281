-- Cards whose sorted set of data plans changed since their previous active day.
, plan_days AS (
  SELECT iccid, day, list_sort(list(DISTINCT plan_id) FILTER (WHERE plan_id IS NOT NULL)) AS plans
  FROM q_data GROUP BY iccid, day),
plan_lag AS (
  SELECT iccid, day, lag(day) OVER w AS previous_day, lag(plans) OVER w AS previous_plans, plans
  FROM plan_days WINDOW w AS (PARTITION BY iccid ORDER BY day))
SELECT iccid, day, previous_day, previous_plans, plans
FROM plan_lag WHERE previous_day IS NOT NULL AND plans <> previous_plans
