WITH r AS {{propagate_risk_detail}},
s AS (SELECT entity_id, count(*) AS entity_size FROM r GROUP BY entity_id)
SELECT r.account_id, r.entity_id, r.labels, r.fraud_risk, s.entity_size FROM r JOIN s USING (entity_id)
