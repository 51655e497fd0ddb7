SELECT r.node_id AS machine_id, m.machine_type, round(r.score, 6) AS score
FROM {{machine_pagerank}} r JOIN (SELECT DISTINCT machine_id, machine_type FROM machines) m ON m.machine_id = r.node_id
ORDER BY round(r.score, 6) DESC, r.node_id LIMIT 10
