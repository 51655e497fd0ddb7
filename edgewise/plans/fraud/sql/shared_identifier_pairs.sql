WITH held AS (
    SELECT DISTINCT l.account_id, l.identifier_id, l.relationship_type
    FROM identifier_links l JOIN accounts a ON a.account_id = l.account_id
    WHERE l.relationship_type IN ('HAS_CC', 'USED'))
SELECT x.account_id AS account_a, y.account_id AS account_b,
       count(DISTINCT CASE WHEN x.relationship_type = 'HAS_CC' THEN x.identifier_id END) AS shared_cards,
       count(DISTINCT CASE WHEN x.relationship_type = 'USED' THEN x.identifier_id END) AS shared_devices
FROM held x JOIN held y
  ON x.identifier_id = y.identifier_id AND x.relationship_type = y.relationship_type AND x.account_id < y.account_id
GROUP BY x.account_id, y.account_id
