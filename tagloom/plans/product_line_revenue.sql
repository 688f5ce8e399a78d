-- Orders, money and list prices per month of creation (UTC) and product line.
WITH p AS (SELECT product_name, valid_from, arg_max(coalesce(family, 'unlisted'), price_id) AS family,
                  arg_max(struct_pack(c := list_cents), price_id).c AS list_cents
           FROM product_prices GROUP BY product_name, valid_from),
o AS (SELECT trim(regexp_extract(replace(product_name, chr(1), ' '), '^[^\t\r\n]*'), ' ') AS product,
             lower(trim(status, ' ')) AS status, amount_cents, created_at FROM pay_orders)
SELECT strftime(created_at, '%Y%m') AS month, coalesce(p.family, 'unlisted') AS family, count(*) AS orders,
       coalesce(sum(amount_cents) FILTER (status = 'paid'), 0)::BIGINT AS paid_cents,
       coalesce(sum(amount_cents) FILTER (status = 'refunded'), 0)::BIGINT AS refunded_cents,
       coalesce(sum(list_cents) FILTER (status = 'paid'), 0)::BIGINT AS list_cents
FROM o ASOF LEFT JOIN p ON o.product = p.product_name AND o.created_at >= p.valid_from
GROUP BY 1, 2
