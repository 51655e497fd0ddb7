SELECT * FROM procedures
WHERE patient_id IN (SELECT patient_id FROM procedures WHERE reason_code IN (728829089, 19836077, 37784551, 94466158))
