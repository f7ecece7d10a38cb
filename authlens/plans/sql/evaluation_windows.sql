-- Every instant paired with each distinct event of its trailing hour.
WITH ev AS (SELECT DISTINCT ON (id) id, ts, channel, result, latency_ms FROM login_events)
SELECT i.instant_id, i.as_of, ev.id, ev.ts, ev.channel, ev.result, ev.latency_ms
FROM eval_instants i JOIN ev ON ev.ts >= i.as_of - INTERVAL 60 MINUTE AND ev.ts <= i.as_of
