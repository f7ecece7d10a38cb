-- Alerts of stored snapshots, in stored order.
WITH p AS (
    SELECT snapshot_id, monitor, as_of, from_json(body -> '$.alerts', '["JSON"]') AS arr
    FROM metric_snapshots
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.alerts') = 'ARRAY'
), e AS (
    SELECT snapshot_id, monitor, as_of, unnest(arr) AS el, unnest(range(1, len(arr) + 1)) AS position FROM p
)
SELECT snapshot_id, monitor, as_of, CAST(position AS INTEGER) AS position,
       el ->> '$.id' AS id, el ->> '$.time' AS time, el ->> '$.severity' AS severity,
       el ->> '$.type' AS type, el ->> '$.message' AS message
FROM e
