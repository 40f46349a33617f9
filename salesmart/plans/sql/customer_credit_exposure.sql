-- uses: open_invoices, current_customers
WITH ids AS (SELECT customer_id FROM current_customers UNION SELECT bill_to_customer_id FROM open_invoices),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
state AS (
  SELECT c.customer_id, d.d, arg_max(c.is_on_credit_hold,
         (c.last_edited_when, c.ingestion_year, c.ingestion_month, c.ingestion_day)) AS held
  FROM (SELECT * FROM customers WHERE customer_id IN (SELECT customer_id FROM customers WHERE is_on_credit_hold)) c
  JOIN days d ON CAST(c.last_edited_when AS DATE) <= d.d GROUP BY 1, 2)
SELECT ids.customer_id, CAST(coalesce(o.v, 0) AS DECIMAL(28,2)) AS open_value, c.credit_limit,
       CAST(c.credit_limit - coalesce(o.v, 0) AS DECIMAL(28,2)) AS available_credit,
       CAST(coalesce(h.n, 0) AS INTEGER) AS days_on_hold
FROM ids LEFT JOIN current_customers c ON c.customer_id = ids.customer_id
LEFT JOIN (SELECT bill_to_customer_id AS id, sum(open_value) AS v FROM open_invoices GROUP BY 1) o ON o.id = ids.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS n FROM state WHERE held GROUP BY 1) h ON h.customer_id = ids.customer_id
