-- Without a summarizer every context row keeps a null summary.
SELECT snapshot_id, monitor, as_of, CAST(NULL AS VARCHAR) AS summary
FROM metric_snapshots WHERE json_valid(body) AND json_type(body) = 'OBJECT'
