SELECT sender_id, rank::INTEGER AS rank, receiver_id, total_amount FROM (
    SELECT sender_id, receiver_id, total_amount,
           row_number() OVER (PARTITION BY sender_id ORDER BY total_amount DESC, receiver_id) AS rank
    FROM {{p2p_pair_totals}} WHERE total_amount IS NOT NULL)
WHERE rank <= 5
