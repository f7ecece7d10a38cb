-- Spike alerts per channel at 2025-07-01 00:00 UTC.
WITH ev AS (
    SELECT DISTINCT ON (id) id, ts, channel, result FROM login_events
    WHERE ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 60 MINUTE
      AND ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
), b AS (
    SELECT channel, epoch_us(ts) - epoch_us(ts) % 60000000 AS bu,
           count(*) AS attempts, count(*) FILTER (WHERE result = 'FAIL') AS failures
    FROM ev GROUP BY 1, 2
), last AS (
    SELECT *, failures / attempts AS rate,
           row_number() OVER (PARTITION BY channel ORDER BY bu DESC) AS rn FROM b
)
SELECT channel, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS as_of,
       'FR-' || CAST(epoch(TIMESTAMPTZ '2025-07-01 00:00:00+00') AS BIGINT) AS id,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS time, 'CRIT' AS severity, 'FAIL_RATE_SPIKE' AS type,
       'Fail rate ' || printf('%.1f', rate * 100.0) || '% over threshold' AS message
FROM last WHERE rn = 1 AND rate > 0.4 AND attempts >= 30
