WITH r AS {{propagate_risk_detail}},
t AS {{latest_transfers}},
prof AS (
    SELECT entity_id, count(*) AS member_count, count(*) FILTER (WHERE flagged) AS flagged_count, bool_or(at_risk) AS at_risk
    FROM r GROUP BY entity_id),
money AS (
    SELECT s.entity_id,
           sum(t.amount) FILTER (WHERE x.entity_id = s.entity_id) AS internal_amount,
           sum(t.amount) FILTER (WHERE x.entity_id IS NULL OR x.entity_id <> s.entity_id) AS outgoing_amount
    FROM t JOIN r s ON s.account_id = t.sender_id LEFT JOIN r x ON x.account_id = t.receiver_id
    WHERE t.amount IS NOT NULL
    GROUP BY s.entity_id)
SELECT p.entity_id, p.member_count, p.flagged_count, p.at_risk,
       coalesce(m.internal_amount, 0)::DECIMAL(28, 2) AS internal_amount,
       coalesce(m.outgoing_amount, 0)::DECIMAL(28, 2) AS outgoing_amount
FROM prof p LEFT JOIN money m USING (entity_id)
