SELECT patient_id, (1000000000000000000 + row_number() OVER (ORDER BY patient_id) - 1)::BIGINT AS node_id
FROM (SELECT DISTINCT patient_id FROM procedures)
