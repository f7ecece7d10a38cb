-- Every alert with the KPIs and summary of the matching snapshot (largest snapshot_id); missing as 0.
WITH s AS (
    SELECT monitor, as_of, body
    FROM (SELECT *, row_number() OVER (PARTITION BY monitor, as_of ORDER BY snapshot_id DESC) AS rn
          FROM metric_snapshots)
    WHERE rn = 1
), k AS (
    SELECT monitor, as_of,
           CASE WHEN json_valid(body) THEN TRY_CAST(body ->> '$.kpis.attempts' AS BIGINT) END AS attempts,
           CASE WHEN json_valid(body) THEN TRY_CAST(body ->> '$.kpis.failures' AS BIGINT) END AS failures,
           CASE WHEN json_valid(body) THEN TRY_CAST(body ->> '$.kpis.failRate' AS DOUBLE) END AS fail_rate,
           CASE WHEN json_valid(body) THEN TRY_CAST(body ->> '$.kpis.highRisk' AS BIGINT) END AS high_risk,
           CASE WHEN json_valid(body) THEN body ->> '$.summary' END AS summary
    FROM s
)
SELECT a.monitor, a.as_of, a.alert_id, a.time, a.severity, a.type, a.message,
       CAST(coalesce(k.attempts, 0) AS BIGINT) AS attempts,
       CAST(coalesce(k.failures, 0) AS BIGINT) AS failures,
       CAST(coalesce(k.fail_rate, 0.0) AS DOUBLE) AS fail_rate,
       CAST(coalesce(k.high_risk, 0) AS BIGINT) AS high_risk,
       k.summary
FROM alert_history a LEFT JOIN k ON a.monitor = k.monitor AND a.as_of = k.as_of
