SELECT transaction_id, source_file, received_at, reason FROM checked_txn WHERE reason IS NOT NULL
