WITH r AS {{propagate_risk_detail}},
t AS {{latest_transfers}}
SELECT t.transfer_id, t.sender_id, t.receiver_id, t.amount, t.status, t.ingest_ts,
       CASE WHEN s.account_id IS NOT NULL AND x.account_id IS NOT NULL THEN 'both'
            WHEN s.account_id IS NOT NULL THEN 'sender' ELSE 'receiver' END AS risky_party
FROM t
LEFT JOIN r s ON s.account_id = t.sender_id AND s.at_risk
LEFT JOIN r x ON x.account_id = t.receiver_id AND x.at_risk
WHERE s.account_id IS NOT NULL OR x.account_id IS NOT NULL
