SELECT h.patient_id, s.node_id, count(DISTINCT h.code) AS procedure_count
FROM {{cohort_history}} h JOIN {{surrogate_ids}} s ON s.patient_id = h.patient_id
GROUP BY h.patient_id, s.node_id
