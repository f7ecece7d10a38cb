-- KPIs of every channel's newest occupied minute at every instant.
WITH ev AS (SELECT DISTINCT ON (id) id, ts, channel, result FROM login_events),
w AS (
    SELECT i.instant_id, i.as_of, ev.ts, ev.channel, ev.result
    FROM eval_instants i JOIN ev ON ev.ts >= i.as_of - INTERVAL 60 MINUTE AND ev.ts <= i.as_of
), b AS (
    SELECT instant_id, as_of, channel, epoch_us(ts) - epoch_us(ts) % 60000000 AS bu,
           count(*) AS attempts, count(*) FILTER (WHERE result = 'FAIL') AS failures
    FROM w GROUP BY 1, 2, 3, 4
), last AS (
    SELECT *, row_number() OVER (PARTITION BY instant_id, channel ORDER BY bu DESC) AS rn FROM b
)
SELECT instant_id, as_of, channel,
       CAST(attempts AS BIGINT) AS attempts, CAST(failures AS BIGINT) AS failures,
       failures / attempts AS fail_rate,
       CAST(greatest(0, round_even(failures * CAST(0.3 AS DOUBLE), 0)) AS BIGINT) AS high_risk
FROM last WHERE rn = 1
