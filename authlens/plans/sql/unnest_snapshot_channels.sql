-- Channel entries of stored snapshots.
WITH p AS (
    SELECT snapshot_id, monitor, as_of, from_json(body -> '$.byChannel', '["JSON"]') AS arr
    FROM metric_snapshots
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.byChannel') = 'ARRAY'
), e AS (
    SELECT snapshot_id, monitor, as_of, unnest(arr) AS el, unnest(range(1, len(arr) + 1)) AS position FROM p
)
SELECT snapshot_id, monitor, as_of, CAST(position AS INTEGER) AS position,
       el ->> '$.channel' AS channel,
       TRY_CAST(el ->> '$.attempts' AS BIGINT) AS attempts,
       TRY_CAST(el ->> '$.failures' AS BIGINT) AS failures,
       TRY_CAST(el ->> '$.failRate' AS DOUBLE) AS fail_rate
FROM e
