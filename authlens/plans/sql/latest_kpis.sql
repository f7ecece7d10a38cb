-- KPIs of the newest occupied minute of the trailing hour; one zero row when empty.
WITH ev AS (
    SELECT DISTINCT ON (id) id, ts, result FROM login_events
    WHERE ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 60 MINUTE
      AND ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
), b AS (
    SELECT epoch_us(ts) - epoch_us(ts) % 60000000 AS bu,
           count(*) AS attempts, count(*) FILTER (WHERE result = 'FAIL') AS failures
    FROM ev GROUP BY 1
), last AS (SELECT * FROM b ORDER BY bu DESC LIMIT 1)
SELECT CAST(coalesce(max(attempts), 0) AS BIGINT) AS attempts,
       CAST(coalesce(max(failures), 0) AS BIGINT) AS failures,
       coalesce(max(failures) / max(attempts), 0.0) AS fail_rate,
       CAST(greatest(0, coalesce(round_even(max(failures) * CAST(0.3 AS DOUBLE), 0), 0)) AS BIGINT) AS high_risk
FROM last
