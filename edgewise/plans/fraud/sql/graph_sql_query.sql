WITH latest AS (
    SELECT transfer_id, arg_max(sender_id, ingest_ts) AS s, arg_max(receiver_id, ingest_ts) AS r,
           arg_max(struct_pack(a := amount), ingest_ts).a AS amount
    FROM transfers GROUP BY transfer_id
), ends AS (SELECT s AS node_id, r AS other, amount FROM latest UNION ALL SELECT r, s, amount FROM latest)
SELECT e.node_id, count(*) AS transfer_count, coalesce(sum(e.amount), 0) AS total_amount
FROM ends e
JOIN accounts a ON a.account_id = e.node_id AND a.fraud_money_transfer IS DISTINCT FROM 1 AND list_contains(a.labels, 'User')
JOIN accounts o ON o.account_id = e.other AND o.fraud_money_transfer = 1
GROUP BY e.node_id
