SELECT source_id, target_id, 'P2P_WITH_SHARED_CARD' AS relationship_type FROM {{link_shared_card}}
UNION ALL
SELECT source_id, target_id, 'SHARED_IDS' AS relationship_type FROM {{link_shared_ids}}
