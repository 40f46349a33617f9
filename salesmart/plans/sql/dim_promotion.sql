-- uses: current_special_deals
SELECT special_deal_id AS promotion_key, deal_description AS promotion_description, start_date, end_date,
       discount_amount, discount_percentage, 2025 AS execution_year, 1 AS execution_month, 10 AS execution_day
FROM current_special_deals
