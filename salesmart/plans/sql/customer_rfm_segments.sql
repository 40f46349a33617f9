-- uses: fact_sales
WITH per AS (
  SELECT customer_key,
         CAST(DATE '2025-01-01' - make_date(CAST(max(date_key) // 10000 AS INTEGER), CAST(max(date_key) // 100 % 100 AS INTEGER), CAST(max(date_key) % 100 AS INTEGER)) AS INTEGER) AS recency_days,
         count(DISTINCT invoice_key) AS frequency,
         CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS monetary
  FROM fact_sales GROUP BY customer_key),
n AS (SELECT count(*) AS n FROM per),
sc AS (
  SELECT p.*,
    CAST(1 + floor(5 * (SELECT count(*) FROM per q WHERE q.recency_days > p.recency_days) / n.n) AS INTEGER) AS r_score,
    CAST(1 + floor(5 * (SELECT count(*) FROM per q WHERE q.frequency < p.frequency) / n.n) AS INTEGER) AS f_score,
    CAST(1 + floor(5 * (SELECT count(*) FROM per q WHERE q.monetary < p.monetary) / n.n) AS INTEGER) AS m_score
  FROM per p, n)
SELECT customer_key, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM sc
