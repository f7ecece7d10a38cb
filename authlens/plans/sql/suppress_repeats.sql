-- Suppression of repeats within 180 s per key, as a recursive walk over each key's rows in order.
WITH RECURSIVE keyed AS (
    SELECT *, concat_ws('|', coalesce(monitor, 'None'), coalesce(severity, 'None'),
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
)
SELECT a.monitor, a.as_of, a.alert_id, a.time, a.severity, a.type, a.message
FROM a JOIN walk ON a.k = walk.k AND a.rn = walk.rn
WHERE walk.accepted
