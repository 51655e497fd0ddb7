-- Pairs proposed by a card or device of in-degree <= 10, kept when they share more than two identifiers.
WITH deg AS (SELECT identifier_id, count(DISTINCT account_id) AS d FROM identifier_links GROUP BY identifier_id),
held AS (
    SELECT DISTINCT l.account_id, l.identifier_id, l.relationship_type
    FROM identifier_links l JOIN accounts a ON a.account_id = l.account_id
    WHERE l.relationship_type IN ('HAS_CC', 'USED', 'HAS_IP')),
cand AS (
    SELECT DISTINCT x.account_id AS s, y.account_id AS t
    FROM held x JOIN held y ON x.identifier_id = y.identifier_id
    JOIN deg ON deg.identifier_id = x.identifier_id
    WHERE x.relationship_type IN ('HAS_CC', 'USED') AND y.relationship_type IN ('HAS_CC', 'USED')
      AND deg.d <= 10 AND x.account_id < y.account_id),
ids AS (SELECT DISTINCT account_id, identifier_id FROM held)
SELECT c.s AS source_id, c.t AS target_id, count(*) AS shared_count
FROM cand c
JOIN ids i1 ON i1.account_id = c.s
JOIN ids i2 ON i2.account_id = c.t AND i2.identifier_id = i1.identifier_id
GROUP BY c.s, c.t
HAVING count(*) > 2
