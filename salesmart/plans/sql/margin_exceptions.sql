-- uses: current_invoice_lines, current_stock_items
SELECT * FROM (
  SELECT l.invoice_line_id, l.invoice_id, l.stock_item_id, l.quantity, l.unit_price, s.recommended_retail_price, l.line_profit,
         CASE WHEN l.line_profit < 0 AND coalesce(l.unit_price > s.recommended_retail_price, false) THEN 'both'
              WHEN l.line_profit < 0 THEN 'below_cost'
              WHEN coalesce(l.unit_price > s.recommended_retail_price, false) THEN 'above_rrp' END AS reason
  FROM current_invoice_lines l LEFT JOIN current_stock_items s ON s.stock_item_id = l.stock_item_id
  WHERE l.quantity > 0)
WHERE reason IS NOT NULL
