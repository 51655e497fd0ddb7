SELECT account_id, entity_id, labels, fraud_risk FROM {{propagate_risk_detail}}
