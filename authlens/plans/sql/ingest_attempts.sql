-- Requests as pseudonymized login events with their UTC date.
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
