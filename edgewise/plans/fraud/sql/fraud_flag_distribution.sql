SELECT fraud_money_transfer, count(*) AS user_count FROM accounts GROUP BY fraud_money_transfer
