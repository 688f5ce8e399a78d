with recent as (
  select mac, tags from device_events where day between '2026-02-28' and '2026-03-30' and mac is not null and mac <> ''),
entries as (select mac, unnest(map_entries(tags)) as e from recent),
totals as (select mac, e.key as tag, sum(e.value::bigint) as w from entries group by all),
wide as (
  select mac, coalesce(sum(w) filter (tag = 'movie'), 0) as movie, coalesce(sum(w) filter (tag = 'series'), 0) as series,
    coalesce(sum(w) filter (tag in ('kids', 'anime', '少儿')), 0) as family,
    coalesce(sum(w) filter (tag in ('sports', '体育')), 0) as sport, coalesce(sum(w) filter (tag = 'vip'), 0) as vip
  from totals group by mac),
members as (
  select 'film_fans' as segment, mac from wide where movie >= 10 and movie > series
  union all select 'families', mac from wide where family >= 15
  union all select 'sport_upsell', mac from wide where sport >= 10 and vip <= 0)
select segment, mac, count(*) over (partition by mac)::int as segments from members
