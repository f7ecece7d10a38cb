-- Attempts, failures and failure rate per failure reason over the whole event log.
WITH ev AS (SELECT DISTINCT ON (id) id, fail_reason, result FROM login_events)
SELECT fail_reason,
       CAST(count(result) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE result = 'FAIL') AS BIGINT) AS failures,
       CASE WHEN count(result) > 0 THEN count(*) FILTER (WHERE result = 'FAIL') / count(result) ELSE 0.0 END AS fail_rate
FROM ev WHERE fail_reason IS NOT NULL GROUP BY fail_reason
