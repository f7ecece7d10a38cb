-- The channel table of every instant's trailing hour.
WITH ev AS (SELECT DISTINCT ON (id) id, ts, channel, result FROM login_events)
SELECT i.instant_id, i.as_of, ev.channel,
       CAST(count(ev.result) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE ev.result = 'FAIL') AS BIGINT) AS failures,
       CASE WHEN count(ev.result) > 0 THEN count(*) FILTER (WHERE ev.result = 'FAIL') / count(ev.result) ELSE 0.0 END AS fail_rate
FROM eval_instants i JOIN ev ON ev.ts >= i.as_of - INTERVAL 60 MINUTE AND ev.ts <= i.as_of
WHERE ev.channel IS NOT NULL
GROUP BY 1, 2, 3
