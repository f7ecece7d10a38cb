-- Legacy rows with a full ISO-8601 time (no zone means UTC); latency as a double when decimal text.
WITH t AS (
    SELECT *,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
                THEN TRY_CAST(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN ts ELSE ts || '+00:00' END
                              AS TIMESTAMPTZ) END AS parsed_ts,
           CASE WHEN regexp_matches(latency_ms, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                THEN TRY_CAST(latency_ms AS DOUBLE) END AS parsed_latency
    FROM legacy_login_events
)
SELECT id, parsed_ts AS ts, channel, user_hash, ip, ua, fingerprint, result, fail_reason,
       parsed_latency AS latency_ms
FROM t WHERE parsed_ts IS NOT NULL
