-- Watch durations per event type: sum, count, truncated integer mean and exact mean.
SELECT event_type, CAST(sum(duration_s) AS BIGINT) AS total, count(duration_s) AS n,
       CASE WHEN count(duration_s) > 0 THEN CAST(trunc(sum(duration_s) / count(duration_s)) AS BIGINT) END AS mean_int,
       CASE WHEN count(duration_s) > 0 THEN sum(duration_s) / count(duration_s) END AS mean
FROM device_events GROUP BY event_type
