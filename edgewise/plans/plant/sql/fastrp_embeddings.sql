-- Start vectors from md5('42:node:dim'); two averaged, unit-scaled hops over out-edges; hop1 + hop2.
WITH p AS {{plant_projection}},
nodes AS (SELECT source_id AS n FROM p UNION SELECT target_id FROM p),
dims AS (SELECT range AS i FROM range(16)),
r AS (
    SELECT n, i, CASE WHEN u < 1.0 / 6 THEN sqrt(3) WHEN u >= 5.0 / 6 THEN -sqrt(3) ELSE 0 END AS v
    FROM (SELECT n, i, ('0x' || substr(md5('42:' || n || ':' || i), 1, 8))::UBIGINT / 4294967296.0 AS u FROM nodes, dims)),
a1 AS (SELECT p.source_id AS n, r.i, avg(r.v) AS v FROM p JOIN r ON r.n = p.target_id GROUP BY p.source_id, r.i),
h1 AS (SELECT n, i, CASE WHEN nrm > 0 THEN v / nrm ELSE 0 END AS v FROM (SELECT n, i, v, sqrt(sum(v * v) OVER (PARTITION BY n)) AS nrm FROM a1)),
h1all AS (SELECT nodes.n, dims.i, coalesce(h1.v, 0) AS v FROM nodes CROSS JOIN dims LEFT JOIN h1 ON h1.n = nodes.n AND h1.i = dims.i),
a2 AS (SELECT p.source_id AS n, h.i, avg(h.v) AS v FROM p JOIN h1all h ON h.n = p.target_id GROUP BY p.source_id, h.i),
h2 AS (SELECT n, i, CASE WHEN nrm > 0 THEN v / nrm ELSE 0 END AS v FROM (SELECT n, i, v, sqrt(sum(v * v) OVER (PARTITION BY n)) AS nrm FROM a2)),
e AS (SELECT h1all.n, h1all.i, h1all.v + coalesce(h2.v, 0) AS v FROM h1all LEFT JOIN h2 ON h2.n = h1all.n AND h2.i = h1all.i)
SELECT n AS node_id, list(v ORDER BY i) AS embedding FROM e GROUP BY n
