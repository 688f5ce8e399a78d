-- One row per app element with its 0-based position; a null row for a null or empty list.
SELECT report_id, CAST(i - 1 AS INTEGER) AS pos, apps[i] AS app
FROM device_reports, range(1, len(apps) + 1) t(i) WHERE len(apps) > 0
UNION ALL
SELECT report_id, NULL, NULL FROM device_reports WHERE apps IS NULL OR len(apps) = 0
