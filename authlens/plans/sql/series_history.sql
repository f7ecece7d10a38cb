-- The gap-filled trailing-hour series at every instant.
WITH ev AS (SELECT DISTINCT ON (id) id, ts, result, latency_ms FROM login_events),
w AS (
    SELECT i.instant_id, i.as_of, ev.ts, ev.result, ev.latency_ms
    FROM eval_instants i JOIN ev ON ev.ts >= i.as_of - INTERVAL 60 MINUTE AND ev.ts <= i.as_of
), b AS (
    SELECT instant_id, as_of, epoch_us(ts) - epoch_us(ts) % 60000000 AS bu,
           count(*) AS attempts, count(*) FILTER (WHERE result = 'FAIL') AS failures,
           avg(latency_ms) AS latency
    FROM w GROUP BY 1, 2, 3
), grid AS (
    SELECT instant_id, as_of, unnest(range(min(bu), max(bu) + 1, 60000000)) AS bu FROM b GROUP BY 1, 2
)
SELECT grid.instant_id, grid.as_of, make_timestamp(grid.bu) AT TIME ZONE 'UTC' AS bucket,
       CAST(coalesce(b.attempts, 0) AS BIGINT) AS attempts,
       CAST(coalesce(b.failures, 0) AS BIGINT) AS failures,
       CAST(coalesce(b.latency, 0.0) AS DOUBLE) AS latency_ms,
       CASE WHEN coalesce(b.attempts, 0) > 0 THEN b.failures / b.attempts ELSE 0.0 END AS fail_rate
FROM grid LEFT JOIN b USING (instant_id, as_of, bu)
