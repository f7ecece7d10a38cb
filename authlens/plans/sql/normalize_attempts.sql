-- Requests with defaults and transport fallbacks.
SELECT id, received_at AS ts,
       coalesce(channel, 'WEB') AS channel,
       coalesce(fingerprint, 'anon') AS fingerprint,
       coalesce(nullif(ip, ''), client_host) AS ip,
       coalesce(nullif(ua, ''), nullif(header_ua, ''), '') AS ua
FROM login_attempts
