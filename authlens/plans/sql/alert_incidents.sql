-- Incidents per monitor: alerts at most 60 minutes apart, with what suppression leaves of them.
WITH RECURSIVE keyed AS (
    SELECT DISTINCT *, concat_ws('|', coalesce(monitor, 'None'), coalesce(severity, 'None'),
                                 coalesce(type, 'None'), coalesce(message, 'None')) AS k
    FROM alert_history
), a AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY as_of, alert_id, time) AS rn FROM keyed
), walk AS (
    SELECT k, rn, as_of AS last_accepted, true AS accepted FROM a WHERE rn = 1
    UNION ALL
    SELECT a.k, a.rn,
           CASE WHEN a.as_of >= w.last_accepted + INTERVAL 180 SECOND THEN a.as_of ELSE w.last_accepted END,
           a.as_of >= w.last_accepted + INTERVAL 180 SECOND
    FROM walk w JOIN a ON a.k = w.k AND a.rn = w.rn + 1
), gaps AS (
    SELECT a.*, walk.accepted, lag(as_of) OVER (PARTITION BY monitor ORDER BY as_of, a.k, a.rn) AS previous
    FROM a JOIN walk ON a.k = walk.k AND a.rn = walk.rn
), numbered AS (
    SELECT *, count(*) FILTER (WHERE previous IS NULL OR as_of > previous + INTERVAL 60 MINUTE)
                  OVER (PARTITION BY monitor ORDER BY as_of, k, rn ROWS UNBOUNDED PRECEDING) AS incident
    FROM gaps
)
SELECT monitor, min(as_of) AS started_at, max(as_of) AS ended_at, count(*) AS alerts,
       count(*) FILTER (WHERE accepted) AS notifications,
       coalesce(list_sort(list(DISTINCT type) FILTER (WHERE type IS NOT NULL)), []) AS types,
       max(TRY_CAST(regexp_extract(message, '^Fail rate (\d+(\.\d+)?)% over threshold$', 1) AS DOUBLE)) AS peak_fail_rate
FROM numbered GROUP BY monitor, incident
