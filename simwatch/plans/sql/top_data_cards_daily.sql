SELECT day, CAST(r AS INTEGER) AS rank, iccid, data_rounded
FROM (SELECT day, iccid, data_rounded, row_number() OVER (PARTITION BY day ORDER BY data_rounded DESC, iccid) AS r
      FROM (SELECT day, iccid, CAST(sum(data_rounded) AS BIGINT) AS data_rounded FROM q_data GROUP BY day, iccid))
WHERE r <= 20
