-- KPIs of each channel's newest occupied minute of the trailing hour.
WITH ev AS (
    SELECT DISTINCT ON (id) id, ts, channel, result FROM login_events
    WHERE ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 60 MINUTE
      AND ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
), b AS (
    SELECT channel, epoch_us(ts) - epoch_us(ts) % 60000000 AS bu,
           count(*) AS attempts, count(*) FILTER (WHERE result = 'FAIL') AS failures
    FROM ev GROUP BY 1, 2
), last AS (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY bu DESC) AS rn FROM b
)
SELECT channel, CAST(attempts AS BIGINT) AS attempts, CAST(failures AS BIGINT) AS failures,
       failures / attempts AS fail_rate,
       CAST(greatest(0, round_even(failures * CAST(0.3 AS DOUBLE), 0)) AS BIGINT) AS high_risk
FROM last WHERE rn = 1
