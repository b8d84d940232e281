SELECT feed, day, sim_state, CAST(count(*) AS BIGINT) AS records FROM all_wf GROUP BY feed, day, sim_state
