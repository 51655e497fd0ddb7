-- Distinct identifier edges per type, plus distinct transfers as P2P.
SELECT relationship_type, count(*) AS relationship_count
FROM (SELECT DISTINCT account_id, identifier_id, relationship_type FROM identifier_links)
GROUP BY relationship_type
UNION ALL
SELECT 'P2P' AS relationship_type, count(DISTINCT transfer_id) AS relationship_count
FROM transfers
HAVING count(DISTINCT transfer_id) > 0
