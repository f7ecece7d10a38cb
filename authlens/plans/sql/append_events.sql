-- Every login event, copies included, with its UTC date.
SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date FROM login_events
