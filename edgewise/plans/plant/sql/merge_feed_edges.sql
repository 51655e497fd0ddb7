-- Last loaded row per (src, dst, type) among feeds whose both ends are machines.
SELECT src_machine_id, dst_machine_id, relationship_type, throughput_rate, load_seq
FROM feeds f
WHERE src_machine_id IN (SELECT machine_id FROM machines) AND dst_machine_id IN (SELECT machine_id FROM machines)
QUALIFY row_number() OVER (PARTITION BY src_machine_id, dst_machine_id, relationship_type ORDER BY load_seq DESC) = 1
