-- Dense per-minute series of the whole event log.
WITH ev AS (SELECT DISTINCT ON (id) id, ts, result, latency_ms FROM login_events),
b AS (
    SELECT epoch_us(ts) - epoch_us(ts) % 60000000 AS bu,
           count(*) AS attempts,
           count(*) FILTER (WHERE result = 'FAIL') AS failures,
           avg(latency_ms) AS latency
    FROM ev GROUP BY 1
), grid AS (
    SELECT unnest(range(min(bu), max(bu) + 1, 60000000)) AS bu FROM b
)
SELECT make_timestamp(grid.bu) AT TIME ZONE 'UTC' AS bucket,
       CAST(coalesce(b.attempts, 0) AS BIGINT) AS attempts,
       CAST(coalesce(b.failures, 0) AS BIGINT) AS failures,
       CAST(coalesce(b.latency, 0.0) AS DOUBLE) AS latency_ms,
       CASE WHEN coalesce(b.attempts, 0) > 0 THEN b.failures / b.attempts ELSE 0.0 END AS fail_rate
FROM grid LEFT JOIN b USING (bu)
