-- uses: fact_sales, current_people
SELECT a.month_key, a.sales_person_key, p.full_name, a.invoices, a.net_revenue,
       CAST(rank() OVER (PARTITION BY a.month_key ORDER BY a.net_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT month_key, sales_person_key, count(DISTINCT invoice_key) AS invoices,
             CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue
      FROM fact_sales GROUP BY 1, 2) a
LEFT JOIN current_people p ON p.person_id = a.sales_person_key
