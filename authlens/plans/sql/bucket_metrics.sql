-- Per-minute series over the whole event log, occupied minutes only.
WITH ev AS (SELECT DISTINCT ON (id) id, ts, result, latency_ms FROM login_events)
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 60000000) AT TIME ZONE 'UTC' AS bucket,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE result = 'FAIL') AS BIGINT) AS failures,
       CAST(coalesce(avg(latency_ms), 0.0) AS DOUBLE) AS latency_ms,
       count(*) FILTER (WHERE result = 'FAIL') / count(*) AS fail_rate
FROM ev GROUP BY 1
