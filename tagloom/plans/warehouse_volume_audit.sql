with days as (select strftime(d, '%Y-%m-%d') as day, dayofweek(d) as wd
              from generate_series(date '2026-03-01', date '2026-03-30', interval 1 day) s(d)),
counts as (
  select 'device_events' as table_name, day, count(*) as n from device_events group by day
  union all select 'device_ids', day, count(*) from device_ids group by day
  union all select 'rec_candidates', day, count(*) from rec_candidates group by day
  union all select 'csv_lines', regexp_extract(file_path, 'day=([^/]+)/', 1), count(*) from csv_lines group by 2),
filled as (
  select t.table_name, days.day, wd, coalesce(n, 0) as rows
  from days cross join (select distinct table_name from counts) t
  left join counts c on c.table_name = t.table_name and c.day = days.day),
usual as (select *, median(rows) over (partition by table_name, wd) as expected from filled),
spreads as (select *, median(abs(rows - expected)) over (partition by table_name, wd) as spread from usual)
select table_name, day, rows, expected::double, spread::double,
  case when rows = 0 then 'missing' when rows < expected - 3 * spread and rows < 0.75 * expected then 'low' else 'ok' end
from spreads
