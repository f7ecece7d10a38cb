-- The rows of all three writers of one event log.
(
SELECT id, received_at AS ts,
       coalesce(channel, 'WEB') AS channel,
       sha256(coalesce(email, '')) AS user_hash,
       coalesce(nullif(ip, ''), client_host) AS ip,
       coalesce(nullif(ua, ''), nullif(header_ua, ''), '') AS ua,
       coalesce(fingerprint, 'anon') AS fingerprint,
       CASE WHEN ok THEN 'SUCCESS' ELSE 'FAIL' END AS result,
       coalesce(fail_reason, CASE WHEN ok THEN 'NONE' ELSE 'INVALID_PW' END) AS fail_reason,
       CAST(coalesce(latency_ms, CASE WHEN ok THEN 80 ELSE 120 END) AS BIGINT) AS latency_ms,
       CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM login_attempts
)
UNION ALL
(
SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date FROM login_events
)
UNION ALL
(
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
       TRY_CAST(trunc(parsed_latency) AS BIGINT) AS latency_ms,
       CAST(parsed_ts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM t WHERE parsed_ts IS NOT NULL
)
