-- Per-minute series of the cleaned legacy export.
WITH t AS (
    SELECT *,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
                THEN TRY_CAST(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN ts ELSE ts || '+00:00' END
                              AS TIMESTAMPTZ) END AS parsed_ts,
           CASE WHEN regexp_matches(latency_ms, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                THEN TRY_CAST(latency_ms AS DOUBLE) END AS parsed_latency
    FROM legacy_login_events
)
SELECT make_timestamp(epoch_us(parsed_ts) - epoch_us(parsed_ts) % 60000000) AT TIME ZONE 'UTC' AS bucket,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE result = 'FAIL') AS BIGINT) AS failures,
       CAST(coalesce(avg(parsed_latency), 0.0) AS DOUBLE) AS latency_ms,
       count(*) FILTER (WHERE result = 'FAIL') / count(*) AS fail_rate
FROM t WHERE parsed_ts IS NOT NULL GROUP BY 1
