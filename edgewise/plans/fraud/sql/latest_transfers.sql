SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingest_ts DESC) = 1
