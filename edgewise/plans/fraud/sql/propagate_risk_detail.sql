WITH ent AS {{resolve_entities}},
base AS (
    SELECT a.account_id, e.entity_id, a.labels, coalesce(a.fraud_money_transfer = 1, false) AS flagged
    FROM accounts a JOIN ent e ON e.account_id = a.account_id),
risky AS (SELECT entity_id, bool_or(flagged) AS ef FROM base GROUP BY entity_id)
SELECT account_id, entity_id,
       list_sort(list_distinct(labels
           || CASE WHEN flagged THEN ['FlaggedUser'] ELSE []::VARCHAR[] END
           || CASE WHEN ef THEN ['FraudRiskUser'] ELSE []::VARCHAR[] END)) AS labels,
       (CASE WHEN ef THEN 1 END)::INTEGER AS fraud_risk,
       flagged,
       ef AS at_risk
FROM base JOIN risky USING (entity_id)
