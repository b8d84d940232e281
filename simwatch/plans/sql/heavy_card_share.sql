SELECT day, records, top_iccid, top_records, CAST(top_records AS DOUBLE) / records AS share
FROM (SELECT day, CAST(sum(n) OVER (PARTITION BY day) AS BIGINT) AS records, iccid AS top_iccid, n AS top_records,
             row_number() OVER (PARTITION BY day ORDER BY n DESC, iccid) AS r
      FROM (SELECT day, iccid, CAST(count(*) AS BIGINT) AS n FROM data_usage GROUP BY day, iccid))
WHERE r = 1
