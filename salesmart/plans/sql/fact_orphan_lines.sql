-- uses: current_invoice_lines
SELECT invoice_line_id, invoice_id, stock_item_id, quantity, extended_price,
       make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date
FROM current_invoice_lines
WHERE invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)
