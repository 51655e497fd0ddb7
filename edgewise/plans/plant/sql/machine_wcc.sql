WITH RECURSIVE p AS {{plant_projection}},
edges AS (SELECT source_id AS a, target_id AS b FROM p UNION SELECT target_id, source_id FROM p),
nodes AS (SELECT source_id AS n FROM p UNION SELECT target_id FROM p),
reach(node_id, other) AS (
    SELECT n, n FROM nodes
    UNION
    SELECT r.node_id, e.b FROM reach r JOIN edges e ON e.a = r.other)
SELECT node_id, min(other) AS component_id FROM reach GROUP BY node_id
