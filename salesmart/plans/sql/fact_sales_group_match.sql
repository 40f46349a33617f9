-- uses: current_invoice_lines, current_invoices, current_customers, current_stock_items, current_special_deals
-- Like fact_sales, paired with every deal of the customer's buying group, ignoring dates.
-- unit_profit is rounded half away from zero in exact integer arithmetic (ten-thousandths).
SELECT
  l.invoice_line_id AS invoice_line_key,
  l.invoice_id AS invoice_key,
  i.customer_id AS customer_key,
  l.stock_item_id AS product_key,
  i.delivery_method_id AS delivery_method_key,
  i.salesperson_person_id AS sales_person_key,
  g.special_deal_id AS promotion_key,
  CAST(year(i.invoice_date) * 10000 + month(i.invoice_date) * 100 + day(i.invoice_date) AS INTEGER) AS date_key,
  l.quantity,
  l.extended_price AS gross_revenue,
  l.unit_price AS net_unit_price,
  s.unit_price AS regular_unit_price,
  CAST(s.unit_price - l.unit_price AS DECIMAL(18,2)) AS discount_unit_price,
  CAST(l.up AS DECIMAL(18,4)) AS unit_profit,
  CAST(l.unit_price - l.up AS DECIMAL(18,4)) AS unit_cost,
  CAST(l.unit_price * l.quantity AS DECIMAL(18,2)) AS net_revenue,
  CAST(CASE WHEN l.quantity <> 0 THEN l.unit_price * l.quantity - l.line_profit END AS DECIMAL(18,2)) AS cost_amount,
  CAST(CASE WHEN l.quantity <> 0 THEN l.extended_price - (l.unit_price * l.quantity - l.line_profit) END AS DECIMAL(18,2)) AS gross_profit,
  CAST(CASE WHEN l.quantity <> 0 THEN l.unit_price * l.quantity - (l.unit_price * l.quantity - l.line_profit) END AS DECIMAL(18,2)) AS net_profit,
  CAST(year(i.invoice_date) * 100 + month(i.invoice_date) AS INTEGER) AS month_key
FROM (
  SELECT *, CASE WHEN quantity <> 0 THEN
    CAST(sign(line_profit) * sign(quantity)
         * ((2 * CAST(abs(line_profit) * 10000 AS BIGINT) + abs(quantity)) // (2 * abs(quantity))) AS DECIMAL(18,0))
    * CAST(0.0001 AS DECIMAL(5,4)) END AS up
  FROM current_invoice_lines) l
JOIN current_invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN current_customers c ON c.customer_id = i.customer_id
LEFT JOIN current_stock_items s ON s.stock_item_id = l.stock_item_id
LEFT JOIN current_special_deals g ON g.buying_group_id = c.buying_group_id
