with clicks as (
  select did, event_time, content_id, event_id from device_events
  where lower(trim(event_type, ' ')) = 'ad_click' and did <> '' and event_time is not null and content_id is not null),
paid as (select order_id, did, created_at, amount_cents from pay_orders where lower(trim(status, ' ')) = 'paid' and did <> ''),
ranked as (
  select p.order_id, p.amount_cents, c.content_id,
    row_number() over (partition by p.order_id order by c.event_time desc, c.content_id desc) as nth
  from paid p join clicks c on c.did = p.did and c.event_time between p.created_at - interval 7 day and p.created_at),
credited as (select content_id, count(*) as orders, sum(amount_cents) as revenue from ranked where nth = 1 group by 1)
select c.content_id, count(distinct event_id) as clicks, coalesce(any_value(orders), 0) as orders,
  coalesce(any_value(revenue), 0)::bigint as revenue_cents
from clicks c left join credited using (content_id) group by 1
