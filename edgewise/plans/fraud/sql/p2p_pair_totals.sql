SELECT sender_id, receiver_id, count(*) AS transfer_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       min(transfer_ts) AS first_ts, max(transfer_ts) AS last_ts
FROM {{latest_transfers}}
GROUP BY sender_id, receiver_id
