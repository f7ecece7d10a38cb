-- Per-monitor alert feed, newest evaluation first, with display colours.
SELECT monitor,
       CAST(row_number() OVER (PARTITION BY monitor ORDER BY as_of DESC NULLS LAST,
            CASE WHEN type = 'FAIL_RATE_SPIKE' THEN 0 ELSE 1 END DESC,
            alert_id DESC NULLS LAST, time DESC NULLS LAST, severity DESC NULLS LAST,
            type DESC NULLS LAST, message DESC NULLS LAST) AS INTEGER) AS feed_rank,
       as_of, alert_id, time, severity, type, message,
       CASE WHEN severity IS NULL THEN 'blue' WHEN severity = 'CRIT' THEN 'red'
            WHEN severity = 'WARN' THEN 'orange' WHEN severity = 'INFO' THEN 'blue' ELSE 'gray' END AS color
FROM alert_history
