SELECT 'duplicate_node_id' AS "check", machine_id AS entity_id, count(*) AS row_count
FROM machines GROUP BY machine_id HAVING count(*) > 1
UNION ALL
SELECT 'dangling_source', src_machine_id, count(*) FROM feeds
WHERE src_machine_id NOT IN (SELECT machine_id FROM machines) GROUP BY src_machine_id
UNION ALL
SELECT 'dangling_target', dst_machine_id, count(*) FROM feeds
WHERE dst_machine_id NOT IN (SELECT machine_id FROM machines) GROUP BY dst_machine_id
