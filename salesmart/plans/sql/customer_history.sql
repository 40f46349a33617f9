WITH d AS (
  SELECT customer_id, customer_name, bill_to_customer_id, customer_category_id, buying_group_id, delivery_method_id, delivery_city_id, credit_limit, account_opened_date, standard_discount_percentage, is_on_credit_hold, payment_days, phone_number, fax_number, website_url, delivery_postal_code, CAST(last_edited_when AS DATE) AS valid_from FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(last_edited_when AS DATE)
    ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1),
k AS (
  SELECT *, lag(valid_from) OVER w IS NULL
      OR customer_name IS DISTINCT FROM lag(customer_name) OVER w
      OR bill_to_customer_id IS DISTINCT FROM lag(bill_to_customer_id) OVER w
      OR customer_category_id IS DISTINCT FROM lag(customer_category_id) OVER w
      OR buying_group_id IS DISTINCT FROM lag(buying_group_id) OVER w
      OR delivery_method_id IS DISTINCT FROM lag(delivery_method_id) OVER w
      OR delivery_city_id IS DISTINCT FROM lag(delivery_city_id) OVER w
      OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER w
      OR account_opened_date IS DISTINCT FROM lag(account_opened_date) OVER w
      OR standard_discount_percentage IS DISTINCT FROM lag(standard_discount_percentage) OVER w
      OR is_on_credit_hold IS DISTINCT FROM lag(is_on_credit_hold) OVER w
      OR payment_days IS DISTINCT FROM lag(payment_days) OVER w
      OR phone_number IS DISTINCT FROM lag(phone_number) OVER w
      OR fax_number IS DISTINCT FROM lag(fax_number) OVER w
      OR website_url IS DISTINCT FROM lag(website_url) OVER w
      OR delivery_postal_code IS DISTINCT FROM lag(delivery_postal_code) OVER w AS keep
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, customer_name, bill_to_customer_id, customer_category_id, buying_group_id, delivery_method_id, delivery_city_id, credit_limit, account_opened_date, standard_discount_percentage, is_on_credit_hold, payment_days, phone_number, fax_number, website_url, delivery_postal_code, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM k WHERE keep
