WITH und AS (
    SELECT DISTINCT least(source_id, target_id) AS u, greatest(source_id, target_id) AS v, relationship_type
    FROM {{link_edges}} WHERE source_id <> target_id)
SELECT a.account_id AS source_id, und.v AS target_id, und.relationship_type
FROM accounts a LEFT JOIN und ON und.u = a.account_id
