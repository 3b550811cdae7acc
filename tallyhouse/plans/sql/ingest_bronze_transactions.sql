SELECT *, NULL AS _bronze_ingested_at, source_file AS _source_file, '2022-01-01 00:00:00' AS _batch_run_ts,
  false AS _is_deleted
FROM transaction_feed
