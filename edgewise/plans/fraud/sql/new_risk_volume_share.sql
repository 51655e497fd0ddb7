WITH r AS {{propagate_risk_detail}},
t AS {{latest_transfers}},
j AS (
    SELECT t.amount, t.sender_id, t.receiver_id, s.account_id IS NOT NULL AS known,
           coalesce(s.at_risk AND NOT s.flagged, false) AS sn,
           coalesce(x.at_risk AND NOT x.flagged, false) AS rn
    FROM t LEFT JOIN r s ON s.account_id = t.sender_id LEFT JOIN r x ON x.account_id = t.receiver_id
    WHERE t.amount IS NOT NULL),
agg AS (
    SELECT sum(amount) FILTER (WHERE known) AS total,
           coalesce(sum(amount) FILTER (WHERE sn), 0) + coalesce(sum(amount) FILTER (WHERE rn AND sender_id <> receiver_id), 0) AS part
    FROM j)
SELECT CASE WHEN total <> 0 THEN round(part::DOUBLE / total::DOUBLE, 3) END AS share FROM agg
