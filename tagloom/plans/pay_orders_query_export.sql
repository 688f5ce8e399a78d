-- Paid orders created in March 2026 (UTC).
SELECT order_id, mac, amount_cents, created_at FROM pay_orders
WHERE status = 'paid' AND created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
