-- MAC and device-id nodes with the smallest label reachable through links, ignoring MACs with over 50 dids.
WITH RECURSIVE p AS (
  SELECT DISTINCT mac, did FROM device_ids WHERE mac IS NOT NULL AND mac <> '' AND did IS NOT NULL),
s AS (SELECT mac FROM p GROUP BY mac HAVING count(*) > 50),
e AS (SELECT 'm:' || mac AS a, 'd:' || did AS b FROM p WHERE mac NOT IN (SELECT mac FROM s)),
g AS (SELECT a AS src, b AS dst FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (
  SELECT DISTINCT src, src FROM g
  UNION
  SELECT r.node, g.dst FROM reach r JOIN g ON g.src = r.other),
c AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM c
