SELECT day, account_id, iccid, CAST(sum(data_total) AS BIGINT) AS data_total, CAST(sum(data_up) AS BIGINT) AS data_up,
       CAST(sum(data_down) AS BIGINT) AS data_down, CAST(sum(data_rounded) AS BIGINT) AS data_rounded
FROM q_data GROUP BY day, account_id, iccid
