SELECT day, account_id, iccid, CAST(sum(voice_raw) AS BIGINT) AS voice_raw,
       CAST(sum(voice_rounded) AS BIGINT) AS voice_rounded
FROM q_voice GROUP BY day, account_id, iccid
