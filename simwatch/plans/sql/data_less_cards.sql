SELECT day, iccid, CAST(sum(sms_count) AS BIGINT) AS sms_count, CAST(sum(voice_rounded) AS BIGINT) AS voice_rounded
FROM all_q o WHERE feed <> 'data'
  AND NOT EXISTS (SELECT 1 FROM q_data d WHERE d.day = o.day AND d.iccid = o.iccid)
GROUP BY day, iccid
