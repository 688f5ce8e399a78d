-- Sessions of a device: events that start at most 30 minutes after all earlier ones end.
WITH e AS (SELECT did, event_id, min(event_time) AS s, coalesce(greatest(max(duration_s), 0), 0) AS d
           FROM device_events WHERE did <> '' AND event_time IS NOT NULL GROUP BY did, event_id),
x AS (SELECT *, s + to_seconds(d) AS e FROM e),
o AS (SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY did ORDER BY s, event_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTE
                     THEN 0 ELSE 1 END AS opens FROM x),
n AS (SELECT *, sum(opens) OVER (PARTITION BY did ORDER BY s, event_id ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT did, min(s) AS session_start, max(e) AS session_end, count(*) AS events, sum(d)::BIGINT AS watched_s
FROM n GROUP BY did, session
