, sessions AS (
  SELECT DISTINCT f[2] AS iccid, f[13] AS country, CAST(try_strptime(f[9], '%Y%m%d%H%M%S') AS TIMESTAMP) AS opened,
         CAST(try_strptime(f[4], '%Y%m%d%H%M%S') AS TIMESTAMP) AS closed
  FROM data_checked WHERE reason IS NULL AND f[2] <> '' AND f[13] <> ''
    AND regexp_full_match(f[9], '[0-9]{14}') AND regexp_full_match(f[4], '[0-9]{14}')),
clashes AS (
  SELECT a.iccid, a.country, greatest(a.opened, b.opened) AS opened, least(a.closed, b.closed) AS closed
  FROM sessions a JOIN sessions b ON a.iccid = b.iccid AND a.country <> b.country AND a.opened < b.closed AND b.opened < a.closed
  WHERE a.opened < a.closed AND b.opened < b.closed),
ordered AS (
  SELECT *, max(closed) OVER (PARTITION BY iccid ORDER BY opened, closed, country ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
  FROM clashes)
SELECT iccid, min(opened) AS first_conflict_at,
       CAST(sum(greatest(0, date_diff('second', greatest(opened, coalesce(covered, opened)), closed))) AS BIGINT) AS conflict_seconds,
       list_sort(list(DISTINCT country)) AS countries
FROM ordered GROUP BY iccid
