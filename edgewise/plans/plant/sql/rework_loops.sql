WITH m AS (SELECT * FROM {{machine_scc}} WHERE node_id IN (SELECT machine_id FROM machines))
SELECT scc_id, node_id AS machine_id FROM m
WHERE scc_id IN (SELECT scc_id FROM m GROUP BY scc_id HAVING count(*) >= 2)
ORDER BY scc_id, machine_id
