-- Twenty unrolled rounds; the Spark job may stop earlier once no score moves by more than 1e-7.
WITH RECURSIVE p AS {{plant_projection}},
nodes AS (SELECT source_id AS n FROM p UNION SELECT target_id FROM p),
deg AS (SELECT source_id AS n, count(*) AS d FROM p GROUP BY source_id),
w AS (
    SELECT p.source_id AS s, p.target_id AS t, count(*)::DOUBLE / any_value(deg.d) AS w
    FROM p JOIN deg ON deg.n = p.source_id GROUP BY p.source_id, p.target_id
    UNION ALL
    SELECT n, n, 0.0 FROM nodes),
pr(it, n, score) AS (
    SELECT 0, n, 0.15::DOUBLE FROM nodes
    UNION ALL
    SELECT q.it + 1, w.t, 0.15 + 0.85 * sum(w.w * q.score)
    FROM pr q JOIN w ON w.s = q.n
    WHERE q.it < 20
    GROUP BY q.it, w.t)
SELECT n AS node_id, score FROM pr WHERE it = 20
