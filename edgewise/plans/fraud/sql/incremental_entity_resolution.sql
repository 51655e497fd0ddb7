SELECT account_id, entity_id FROM {{resolve_entities}}
