-- Rows and distinct MACs per UTC event date, without rows received over 48 hours after the event.
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS rows, count(DISTINCT mac) AS devices
FROM device_events
WHERE event_time IS NOT NULL AND mac IS NOT NULL AND mac <> ''
  AND epoch_us(received_at) - epoch_us(event_time) <= 172800000000
GROUP BY 1
