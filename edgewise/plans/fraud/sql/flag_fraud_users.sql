SELECT account_id,
       list_sort(list_distinct(CASE WHEN fraud_money_transfer = 1 THEN list_append(labels, 'FlaggedUser') ELSE labels END)) AS labels,
       coalesce(fraud_money_transfer = 1, false) AS flagged
FROM accounts
