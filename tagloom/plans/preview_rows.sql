-- The 1000 orders with the smallest order id.
SELECT * FROM pay_orders ORDER BY order_id LIMIT 1000
