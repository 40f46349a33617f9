-- uses: open_invoices, current_customers
WITH o AS (
  SELECT i.bill_to_customer_id, i.open_value, DATE '2024-12-31' - (i.invoice_date + coalesce(c.payment_days, 0)) AS late
  FROM open_invoices i LEFT JOIN current_customers c ON c.customer_id = i.bill_to_customer_id WHERE i.open_value <> 0)
SELECT bill_to_customer_id, count(*) AS open_invoices,
       CAST(coalesce(sum(open_value) FILTER (late <= 0), 0) AS DECIMAL(28,2)) AS not_due,
       CAST(coalesce(sum(open_value) FILTER (late BETWEEN 1 AND 30), 0) AS DECIMAL(28,2)) AS overdue_1_30,
       CAST(coalesce(sum(open_value) FILTER (late BETWEEN 31 AND 60), 0) AS DECIMAL(28,2)) AS overdue_31_60,
       CAST(coalesce(sum(open_value) FILTER (late BETWEEN 61 AND 90), 0) AS DECIMAL(28,2)) AS overdue_61_90,
       CAST(coalesce(sum(open_value) FILTER (late > 90), 0) AS DECIMAL(28,2)) AS overdue_over_90
FROM o GROUP BY 1
