-- uses: fact_sales
WITH b AS (SELECT DISTINCT invoice_key, product_key FROM fact_sales WHERE quantity > 0),
n AS (SELECT product_key, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT count(DISTINCT invoice_key) AS total FROM b),
p AS (SELECT x.product_key AS item_a, y.product_key AS item_b, count(*) AS pair_invoices
      FROM b x JOIN b y ON x.invoice_key = y.invoice_key AND x.product_key < y.product_key
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.item_a, p.item_b, p.pair_invoices, na.n AS item_a_invoices, nb.n AS item_b_invoices,
       CAST(p.pair_invoices AS DOUBLE) * t.total / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.product_key = p.item_a JOIN n nb ON nb.product_key = p.item_b, t
