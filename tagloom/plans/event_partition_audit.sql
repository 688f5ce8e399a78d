-- Each day from 2026-02-27 to 2026-04-02: partition present, holds rows, row count.
WITH d AS (SELECT strftime(x, '%Y-%m-%d') AS day FROM range(DATE '2026-02-27', DATE '2026-04-03', INTERVAL 1 DAY) t(x)),
c AS (SELECT day, count(*) AS n FROM device_events GROUP BY day)
SELECT d.day, c.n IS NOT NULL AS "exists", coalesce(c.n, 0) > 0 AS has_rows, coalesce(c.n, 0) AS row_count
FROM d LEFT JOIN c ON c.day = d.day
