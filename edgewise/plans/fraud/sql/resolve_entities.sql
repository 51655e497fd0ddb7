-- Weak components by recursive reachability; the entity is the smallest reachable account.
WITH RECURSIVE links AS (SELECT source_id, target_id FROM {{link_edges}}),
edges AS (SELECT source_id AS a, target_id AS b FROM links UNION SELECT target_id, source_id FROM links),
reach(account_id, other) AS (
    SELECT account_id, account_id FROM accounts
    UNION
    SELECT r.account_id, e.b FROM reach r JOIN edges e ON e.a = r.other)
SELECT account_id, min(other) AS entity_id FROM reach GROUP BY account_id
