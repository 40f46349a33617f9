SELECT * FROM invoice_lines
QUALIFY row_number() OVER (PARTITION BY invoice_line_id, last_edited_when
  ORDER BY ingestion_year, ingestion_month, ingestion_day) = 1
