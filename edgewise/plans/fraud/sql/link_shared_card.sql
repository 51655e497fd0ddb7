-- Ordered user pairs with a transfer between them and a card held by both.
WITH cards AS (
    SELECT DISTINCT l.account_id, l.identifier_id
    FROM identifier_links l JOIN accounts a ON a.account_id = l.account_id
    WHERE l.relationship_type = 'HAS_CC'),
pairs AS (SELECT DISTINCT sender_id, receiver_id FROM transfers WHERE sender_id <> receiver_id)
SELECT DISTINCT p.sender_id AS source_id, p.receiver_id AS target_id
FROM pairs p
JOIN cards c1 ON c1.account_id = p.sender_id
JOIN cards c2 ON c2.account_id = p.receiver_id AND c2.identifier_id = c1.identifier_id
