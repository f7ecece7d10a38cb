-- The spike rule evaluated at every whole minute of June 2025 (brute force over every window).
WITH ev AS (SELECT DISTINCT ON (id) id, ts, result FROM login_events),
inst AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2025-06-01 00:01:00+00', TIMESTAMPTZ '2025-07-01 00:00:00+00',
                                  INTERVAL 1 MINUTE)) AS as_of
), w AS (
    SELECT inst.as_of, ev.ts, ev.result
    FROM inst JOIN ev ON ev.ts >= inst.as_of - INTERVAL 60 MINUTE AND ev.ts <= inst.as_of
), b AS (
    SELECT as_of, epoch_us(ts) - epoch_us(ts) % 60000000 AS bu,
           count(*) AS attempts, count(*) FILTER (WHERE result = 'FAIL') AS failures
    FROM w GROUP BY 1, 2
), last AS (
    SELECT *, failures / attempts AS rate, row_number() OVER (PARTITION BY as_of ORDER BY bu DESC) AS rn FROM b
)
SELECT as_of, 'FR-' || CAST(epoch(as_of) AS BIGINT) AS id, as_of AS time,
       'CRIT' AS severity, 'FAIL_RATE_SPIKE' AS type,
       'Fail rate ' || printf('%.1f', rate * 100.0) || '% over threshold' AS message
FROM last WHERE rn = 1 AND rate > 0.4 AND attempts >= 30
