SELECT src_machine_id AS source_id, 'Machine' AS source_label, dst_machine_id AS target_id, 'Machine' AS target_label, relationship_type
FROM {{merge_feed_edges}}
UNION ALL
SELECT sensor_id, 'Sensor', machine_id, 'Machine', 'LOGS' FROM {{merge_reading_edges}}
