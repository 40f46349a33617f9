-- uses: current_invoices, current_delivery_methods
WITH a AS (
  SELECT delivery_method_id, CAST(year(invoice_date) AS INTEGER) AS invoice_year, count(*) AS invoices,
         avg(CAST(confirmed_delivery_time AS DATE) - invoice_date) AS avg_delivery_days
  FROM current_invoices GROUP BY 1, 2)
SELECT a.delivery_method_id, m.delivery_method_name, a.invoice_year, a.invoices,
       CAST(a.invoices AS DOUBLE) / sum(a.invoices) OVER (PARTITION BY a.invoice_year) AS share,
       CAST(a.avg_delivery_days AS DOUBLE) AS avg_delivery_days
FROM a LEFT JOIN current_delivery_methods m ON m.delivery_method_id = a.delivery_method_id
