-- All orders in partition 2026-03-31 with newline, carriage return and \x01 removed from text.
SELECT order_id, regexp_replace(mac, '[\n\r\x01]', '', 'g') AS mac, regexp_replace(did, '[\n\r\x01]', '', 'g') AS did,
       regexp_replace(product_name, '[\n\r\x01]', '', 'g') AS product_name, amount_cents,
       regexp_replace(status, '[\n\r\x01]', '', 'g') AS status, created_at, updated_at, '2026-03-31' AS day
FROM pay_orders
