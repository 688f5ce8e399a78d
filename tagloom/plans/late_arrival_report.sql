-- Per load day: late, future-dated and untimed rows, and the largest lag in whole seconds.
SELECT day, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 86400000000) AS late_rows,
  count(*) FILTER (WHERE event_time > received_at) AS future_rows,
  count(*) FILTER (WHERE event_time IS NULL) AS null_time_rows,
  CAST(floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_lag_s
FROM device_events GROUP BY day
