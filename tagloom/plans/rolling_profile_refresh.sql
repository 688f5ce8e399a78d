with runs as (select d::date as run_date from generate_series(date '2026-03-28', date '2026-04-05', interval 1 day) s(d)),
seen as (
  select run_date, mac, tags from device_events join runs
    on day between strftime(run_date - 30, '%Y-%m-%d') and strftime(run_date, '%Y-%m-%d')
  where mac is not null and mac <> ''),
entries as (select run_date, mac, unnest(map_entries(tags)) as e from seen),
totals as (select run_date, mac, e.key as tag, sum(e.value::hugeint) as w from entries where e.value is not null group by all),
merged as (select run_date, mac, string_agg(tag || ':' || w, ',' order by tag) as value from totals group by all)
select s.mac as row_key, 'cf' as family, 'day' || strftime(s.run_date, '%Y-%m-%d') as qualifier, coalesce(value, '') as value
from (select distinct run_date, mac from seen) s left join merged m on m.run_date = s.run_date and m.mac = s.mac
