-- uses: fact_sales
WITH per AS (SELECT product_key, CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue FROM fact_sales GROUP BY 1),
pos AS (
  SELECT product_key, net_revenue,
         sum(net_revenue) OVER (ORDER BY net_revenue DESC, product_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(net_revenue) OVER () AS total
  FROM per WHERE net_revenue > 0)
SELECT product_key, net_revenue, CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (cum - net_revenue) * 20 < total * 16 THEN 'A'
            WHEN (cum - net_revenue) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM pos
UNION ALL
SELECT product_key, net_revenue, NULL, 'C' FROM per WHERE net_revenue <= 0 OR net_revenue IS NULL
