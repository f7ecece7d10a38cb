-- Channel table of the trailing hour before 2025-07-01 00:00 UTC.
WITH ev AS (
    SELECT DISTINCT ON (id) id, channel, result FROM login_events
    WHERE ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 60 MINUTE
      AND ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
)
SELECT channel,
       CAST(count(result) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE result = 'FAIL') AS BIGINT) AS failures,
       CASE WHEN count(result) > 0 THEN count(*) FILTER (WHERE result = 'FAIL') / count(result) ELSE 0.0 END AS fail_rate
FROM ev WHERE channel IS NOT NULL GROUP BY channel
