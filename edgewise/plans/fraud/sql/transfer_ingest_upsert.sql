SELECT transfer_id, sender_id, receiver_id, amount, currency, status, transfer_ts, ingest_ts, memo FROM {{latest_transfers}}
