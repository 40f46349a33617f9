-- uses: customer_geography
SELECT customer_id AS customer_key, customer_name, customer_category_id, buying_group_id,
       CAST(year(account_opened_date) * 10000 + month(account_opened_date) * 100 + day(account_opened_date) AS INTEGER) AS open_date_key,
       phone_number, fax_number, website_url, city_name AS delivery_city, state_province_name AS delivery_state_province,
       country_name AS delivery_country, 2025 AS execution_year, 1 AS execution_month, 10 AS execution_day
FROM customer_geography
