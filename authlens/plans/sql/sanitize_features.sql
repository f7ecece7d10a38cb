-- Hourly per-channel features as doubles with non-finite values replaced.
WITH ev AS (SELECT DISTINCT ON (id) id, ts, channel, result, latency_ms FROM login_events),
s AS (
    SELECT channel,
           make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AT TIME ZONE 'UTC' AS bucket,
           CAST(count(*) AS DOUBLE) AS attempts,
           CAST(count(*) FILTER (WHERE result = 'FAIL') AS DOUBLE) AS failures,
           count(*) FILTER (WHERE result = 'FAIL') / count(*) AS fail_rate,
           CAST(coalesce(avg(latency_ms), 0.0) AS DOUBLE) AS latency_ms
    FROM ev GROUP BY 1, 2
)
SELECT channel, bucket,
       CASE WHEN isnan(attempts) THEN 0.0 WHEN attempts = 'infinity'::DOUBLE THEN 1e9 WHEN attempts = '-infinity'::DOUBLE THEN -1e9 ELSE attempts END AS attempts,
       CASE WHEN isnan(failures) THEN 0.0 WHEN failures = 'infinity'::DOUBLE THEN 1e9 WHEN failures = '-infinity'::DOUBLE THEN -1e9 ELSE failures END AS failures,
       CASE WHEN isnan(fail_rate) THEN 0.0 WHEN fail_rate = 'infinity'::DOUBLE THEN 1e9 WHEN fail_rate = '-infinity'::DOUBLE THEN -1e9 ELSE fail_rate END AS fail_rate,
       CASE WHEN isnan(latency_ms) THEN 0.0 WHEN latency_ms = 'infinity'::DOUBLE THEN 1e9 WHEN latency_ms = '-infinity'::DOUBLE THEN -1e9 ELSE latency_ms END AS latency_ms
FROM s
