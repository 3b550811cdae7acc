SELECT * FROM transaction_feed
