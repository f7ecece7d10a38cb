-- KPIs of the newest occupied minute at every instant, zeros for empty windows.
WITH ev AS (SELECT DISTINCT ON (id) id, ts, result FROM login_events),
w AS (
    SELECT i.instant_id, i.as_of, ev.ts, ev.result
    FROM eval_instants i JOIN ev ON ev.ts >= i.as_of - INTERVAL 60 MINUTE AND ev.ts <= i.as_of
), b AS (
    SELECT instant_id, as_of, epoch_us(ts) - epoch_us(ts) % 60000000 AS bu,
           count(*) AS attempts, count(*) FILTER (WHERE result = 'FAIL') AS failures
    FROM w GROUP BY 1, 2, 3
), last AS (
    SELECT *, row_number() OVER (PARTITION BY instant_id ORDER BY bu DESC) AS rn FROM b
)
SELECT i.instant_id, i.as_of,
       CAST(coalesce(l.attempts, 0) AS BIGINT) AS attempts,
       CAST(coalesce(l.failures, 0) AS BIGINT) AS failures,
       coalesce(l.failures / l.attempts, 0.0) AS fail_rate,
       CAST(greatest(0, coalesce(round_even(l.failures * CAST(0.3 AS DOUBLE), 0), 0)) AS BIGINT) AS high_risk
FROM eval_instants i LEFT JOIN last l ON l.instant_id = i.instant_id AND l.rn = 1
