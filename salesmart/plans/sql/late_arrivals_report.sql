SELECT 'stock_items' AS table_name, r.d AS landing_date, count(*) AS late_rows, CAST(max(r.d - CAST(r.last_edited_when AS DATE)) AS INTEGER) AS max_lag_days
FROM (SELECT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS d FROM stock_items) r
JOIN (SELECT d, max(bm) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM (SELECT make_date(ingestion_year, ingestion_month, ingestion_day) AS d, max(CAST(last_edited_when AS DATE)) AS bm FROM stock_items GROUP BY 1)) m
  ON m.d = r.d
WHERE CAST(r.last_edited_when AS DATE) <= m.mark
GROUP BY 2
UNION ALL
SELECT 'customers' AS table_name, r.d AS landing_date, count(*) AS late_rows, CAST(max(r.d - CAST(r.last_edited_when AS DATE)) AS INTEGER) AS max_lag_days
FROM (SELECT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS d FROM customers) r
JOIN (SELECT d, max(bm) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM (SELECT make_date(ingestion_year, ingestion_month, ingestion_day) AS d, max(CAST(last_edited_when AS DATE)) AS bm FROM customers GROUP BY 1)) m
  ON m.d = r.d
WHERE CAST(r.last_edited_when AS DATE) <= m.mark
GROUP BY 2
UNION ALL
SELECT 'invoices' AS table_name, r.d AS landing_date, count(*) AS late_rows, CAST(max(r.d - CAST(r.last_edited_when AS DATE)) AS INTEGER) AS max_lag_days
FROM (SELECT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS d FROM invoices) r
JOIN (SELECT d, max(bm) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM (SELECT make_date(ingestion_year, ingestion_month, ingestion_day) AS d, max(CAST(last_edited_when AS DATE)) AS bm FROM invoices GROUP BY 1)) m
  ON m.d = r.d
WHERE CAST(r.last_edited_when AS DATE) <= m.mark
GROUP BY 2
UNION ALL
SELECT 'invoice_lines' AS table_name, r.d AS landing_date, count(*) AS late_rows, CAST(max(r.d - CAST(r.last_edited_when AS DATE)) AS INTEGER) AS max_lag_days
FROM (SELECT *, make_date(ingestion_year, ingestion_month, ingestion_day) AS d FROM invoice_lines) r
JOIN (SELECT d, max(bm) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM (SELECT make_date(ingestion_year, ingestion_month, ingestion_day) AS d, max(CAST(last_edited_when AS DATE)) AS bm FROM invoice_lines GROUP BY 1)) m
  ON m.d = r.d
WHERE CAST(r.last_edited_when AS DATE) <= m.mark
GROUP BY 2
