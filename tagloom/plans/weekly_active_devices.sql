-- Rows and distinct present MACs per 7-day period from 2026-03-01 to 2026-03-31.
WITH p AS (
  SELECT CAST(d AS DATE) AS period_start, CAST(d AS DATE) + 7 AS period_end, strftime(d, '%Y-%m-%d') AS label
  FROM range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 7 DAY) t(d))
SELECT p.label, p.period_start,
       count(e.day) AS rows,
       count(DISTINCT CASE WHEN e.mac <> '' THEN e.mac END) AS devices
FROM p LEFT JOIN device_events e
  ON CAST(e.day AS DATE) >= p.period_start AND CAST(e.day AS DATE) < p.period_end
GROUP BY p.label, p.period_start
