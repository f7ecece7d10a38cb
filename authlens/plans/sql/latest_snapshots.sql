-- The newest stored snapshot of each monitor.
SELECT monitor, snapshot_id, as_of, body
FROM (SELECT *, row_number() OVER (PARTITION BY monitor ORDER BY as_of DESC, snapshot_id DESC) AS rn
      FROM metric_snapshots)
WHERE rn = 1
