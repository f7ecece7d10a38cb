-- The newest ten buckets of each channel's gap-filled trailing-hour series.
WITH ev AS (
    SELECT DISTINCT ON (id) id, ts, channel, result, latency_ms FROM login_events
    WHERE ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 60 MINUTE
      AND ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
), b AS (
    SELECT channel, epoch_us(ts) - epoch_us(ts) % 60000000 AS bu,
           count(*) AS attempts, count(*) FILTER (WHERE result = 'FAIL') AS failures,
           avg(latency_ms) AS latency
    FROM ev GROUP BY 1, 2
), grid AS (
    SELECT channel, unnest(range(min(bu), max(bu) + 1, 60000000)) AS bu FROM b GROUP BY channel
), s AS (
    SELECT grid.channel, grid.bu,
           coalesce(b.attempts, 0) AS attempts, coalesce(b.failures, 0) AS failures,
           coalesce(b.latency, 0.0) AS latency,
           row_number() OVER (PARTITION BY grid.channel ORDER BY grid.bu DESC) AS rank
    FROM grid LEFT JOIN b ON grid.channel IS NOT DISTINCT FROM b.channel AND grid.bu = b.bu
)
SELECT channel, make_timestamp(bu) AT TIME ZONE 'UTC' AS bucket, CAST(rank AS INTEGER) AS rank,
       CAST(attempts AS BIGINT) AS attempts, CAST(failures AS BIGINT) AS failures,
       CAST(latency AS DOUBLE) AS latency_ms,
       CASE WHEN attempts > 0 THEN failures / attempts ELSE 0.0 END AS fail_rate
FROM s WHERE rank <= 10
