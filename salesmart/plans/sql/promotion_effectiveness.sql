-- uses: fact_sales, current_special_deals
SELECT d.special_deal_id AS promotion_key, d.buying_group_id, d.start_date, d.end_date,
       count(f.invoice_line_key) AS lines, count(DISTINCT f.invoice_key) AS invoices, count(DISTINCT f.customer_key) AS customers,
       CAST(coalesce(sum(f.gross_revenue), 0) AS DECIMAL(28,2)) AS gross_revenue,
       CAST(coalesce(sum(f.net_profit), 0) AS DECIMAL(28,2)) AS net_profit
FROM current_special_deals d LEFT JOIN fact_sales f ON f.promotion_key = d.special_deal_id
GROUP BY 1, 2, 3, 4
