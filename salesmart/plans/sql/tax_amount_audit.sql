SELECT invoice_line_id, last_edited_when, tax_amount, expected_tax_amount, extended_price, expected_extended_price
FROM (
  SELECT invoice_line_id, last_edited_when, tax_amount, extended_price,
         CAST(round(CAST(unit_price * quantity AS DECIMAL(22,2)) * CAST(tax_rate AS DECIMAL(9,3)) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS expected_tax_amount,
         CAST(unit_price * quantity + tax_amount AS DECIMAL(18,2)) AS expected_extended_price
  FROM invoice_lines
  QUALIFY row_number() OVER (PARTITION BY invoice_line_id, last_edited_when ORDER BY ingestion_year, ingestion_month, ingestion_day) = 1)
WHERE tax_amount IS DISTINCT FROM expected_tax_amount OR extended_price IS DISTINCT FROM expected_extended_price
