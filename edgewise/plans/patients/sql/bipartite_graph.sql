SELECT DISTINCT s.node_id AS source_node_id, h.code AS target_node_id
FROM {{cohort_history}} h JOIN {{surrogate_ids}} s ON s.patient_id = h.patient_id
