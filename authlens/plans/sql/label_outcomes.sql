-- Result, failure reason and latency from the authenticator's decision, supplied values first.
SELECT id,
       CASE WHEN ok THEN 'SUCCESS' ELSE 'FAIL' END AS result,
       coalesce(fail_reason, CASE WHEN ok THEN 'NONE' ELSE 'INVALID_PW' END) AS fail_reason,
       CAST(coalesce(latency_ms, CASE WHEN ok THEN 80 ELSE 120 END) AS BIGINT) AS latency_ms
FROM login_attempts
