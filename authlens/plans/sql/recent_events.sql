-- Distinct events of the trailing hour before 2025-07-01 00:00 UTC.
SELECT DISTINCT ON (id) id, ts, channel, user_hash, ip, ua, fingerprint, result, fail_reason, latency_ms
FROM login_events
WHERE ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 60 MINUTE
  AND ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
