-- Series points of stored snapshots whose ts is an ISO-8601 date-time with zone.
WITH p AS (
    SELECT snapshot_id, monitor, as_of, from_json(body -> '$.timeseries', '["JSON"]') AS arr
    FROM metric_snapshots
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.timeseries') = 'ARRAY'
), e AS (
    SELECT snapshot_id, monitor, as_of, unnest(arr) AS el, unnest(range(1, len(arr) + 1)) AS position FROM p
), t AS (
    SELECT *, el ->> '$.ts' AS ts_text FROM e
)
SELECT snapshot_id, monitor, as_of, CAST(position AS INTEGER) AS position,
       CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
            THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS ts,
       TRY_CAST(el ->> '$.attempts' AS BIGINT) AS attempts,
       TRY_CAST(el ->> '$.failures' AS BIGINT) AS failures
FROM t
WHERE regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
  AND TRY_CAST(ts_text AS TIMESTAMPTZ) IS NOT NULL
