SELECT component_id, count(*) AS machine_count
FROM {{machine_wcc}} w WHERE node_id IN (SELECT machine_id FROM machines)
GROUP BY component_id ORDER BY machine_count DESC, component_id LIMIT 5
