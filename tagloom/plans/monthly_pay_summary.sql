-- Orders per creation month (UTC) and normalised status.
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y%m') AS month, lower(trim(status)) AS status,
       count(*) AS orders, CAST(sum(amount_cents) AS BIGINT) AS total_cents,
       CAST(trunc(sum(amount_cents) / count(*)) AS BIGINT) AS mean_int,
       sum(amount_cents) / count(*) AS mean
FROM pay_orders GROUP BY 1, 2
