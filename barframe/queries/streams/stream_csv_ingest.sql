FROM ${csv_ingest}
