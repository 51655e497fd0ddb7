-- Strong components by transitive closure: a node's id is the smallest node it reaches and that reaches it.
WITH RECURSIVE p AS {{plant_projection}},
edges AS (SELECT DISTINCT source_id AS a, target_id AS b FROM p),
nodes AS (SELECT source_id AS n FROM p UNION SELECT target_id FROM p),
reach(node_id, other) AS (
    SELECT n, n FROM nodes
    UNION
    SELECT r.node_id, e.b FROM reach r JOIN edges e ON e.a = r.other)
SELECT x.node_id, min(x.other) AS scc_id
FROM reach x JOIN reach y ON y.node_id = x.other AND y.other = x.node_id
GROUP BY x.node_id
