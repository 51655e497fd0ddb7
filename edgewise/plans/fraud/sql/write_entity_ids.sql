SELECT a.*, e.entity_id AS wcc_id FROM accounts a LEFT JOIN {{resolve_entities}} e ON e.account_id = a.account_id
