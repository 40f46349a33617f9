SELECT * FROM invoices WHERE ingestion_year = 2023 AND ingestion_month = 6 AND ingestion_day = 30
