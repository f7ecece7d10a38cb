-- KPI display texts of every stored snapshot; anything missing counts as 0.
WITH k AS (
    SELECT snapshot_id, monitor, as_of,
           CASE WHEN json_valid(body) THEN TRY_CAST(body ->> '$.kpis.attempts' AS BIGINT) END AS attempts,
           CASE WHEN json_valid(body) THEN TRY_CAST(body ->> '$.kpis.failures' AS BIGINT) END AS failures,
           CASE WHEN json_valid(body) THEN TRY_CAST(body ->> '$.kpis.failRate' AS DOUBLE) END AS fail_rate,
           CASE WHEN json_valid(body) THEN TRY_CAST(body ->> '$.kpis.highRisk' AS BIGINT) END AS high_risk
    FROM metric_snapshots
)
SELECT snapshot_id, monitor, as_of,
       format('{:,}', coalesce(attempts, 0)) AS attempts_text,
       format('{:,}', coalesce(failures, 0)) AS failures_text,
       printf('%.1f', coalesce(fail_rate, 0.0) * 100.0) || '%' AS fail_rate_text,
       format('{:,}', coalesce(high_risk, 0)) AS high_risk_text
FROM k
