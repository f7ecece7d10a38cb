-- Per-channel failure rate of stored snapshots as a one-decimal percentage, rounded half to even.
WITH p AS (
    SELECT snapshot_id, monitor, as_of, from_json(body -> '$.byChannel', '["JSON"]') AS arr
    FROM metric_snapshots
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.byChannel') = 'ARRAY'
), e AS (
    SELECT snapshot_id, monitor, as_of, unnest(arr) AS el, unnest(range(1, len(arr) + 1)) AS position FROM p
)
SELECT snapshot_id, monitor, as_of, CAST(position AS INTEGER) AS position,
       el ->> '$.channel' AS channel,
       round_even(TRY_CAST(el ->> '$.failRate' AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 AS fail_rate_pct
FROM e
