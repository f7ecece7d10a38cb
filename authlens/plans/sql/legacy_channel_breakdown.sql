-- Channel table of the cleaned legacy export.
WITH t AS (
    SELECT channel, result,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
                THEN TRY_CAST(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN ts ELSE ts || '+00:00' END
                              AS TIMESTAMPTZ) END AS parsed_ts
    FROM legacy_login_events
)
SELECT channel,
       CAST(count(result) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE result = 'FAIL') AS BIGINT) AS failures,
       CASE WHEN count(result) > 0 THEN count(*) FILTER (WHERE result = 'FAIL') / count(result) ELSE 0.0 END AS fail_rate
FROM t WHERE parsed_ts IS NOT NULL AND channel IS NOT NULL GROUP BY channel
