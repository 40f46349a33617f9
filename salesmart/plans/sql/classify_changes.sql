WITH t AS (SELECT * FROM customers WHERE make_date(ingestion_year, ingestion_month, ingestion_day) <= DATE '2023-01-01'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1),
i AS (SELECT * FROM customers WHERE make_date(ingestion_year, ingestion_month, ingestion_day) > DATE '2023-01-01' AND make_date(ingestion_year, ingestion_month, ingestion_day) <= DATE '2023-06-30'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1)
SELECT coalesce(t.customer_id, i.customer_id) AS customer_id,
       CASE WHEN t.customer_id IS NULL THEN 'INSERT' WHEN i.customer_id IS NULL THEN 'UNCHANGED' ELSE 'UPDATE' END AS action,
       CASE WHEN t.customer_id IS NOT NULL AND i.customer_id IS NOT NULL THEN NOT (t.customer_name IS NOT DISTINCT FROM i.customer_name AND t.bill_to_customer_id IS NOT DISTINCT FROM i.bill_to_customer_id AND t.customer_category_id IS NOT DISTINCT FROM i.customer_category_id AND t.buying_group_id IS NOT DISTINCT FROM i.buying_group_id AND t.delivery_method_id IS NOT DISTINCT FROM i.delivery_method_id AND t.delivery_city_id IS NOT DISTINCT FROM i.delivery_city_id AND t.credit_limit IS NOT DISTINCT FROM i.credit_limit AND t.account_opened_date IS NOT DISTINCT FROM i.account_opened_date AND t.standard_discount_percentage IS NOT DISTINCT FROM i.standard_discount_percentage AND t.is_on_credit_hold IS NOT DISTINCT FROM i.is_on_credit_hold AND t.payment_days IS NOT DISTINCT FROM i.payment_days AND t.phone_number IS NOT DISTINCT FROM i.phone_number AND t.fax_number IS NOT DISTINCT FROM i.fax_number AND t.website_url IS NOT DISTINCT FROM i.website_url AND t.delivery_postal_code IS NOT DISTINCT FROM i.delivery_postal_code) END AS values_differ
FROM t FULL OUTER JOIN i ON t.customer_id = i.customer_id
