-- uses: current_customers, geography
-- Current customers with their delivery place (all NULL when a link is broken).
SELECT c.*, g.city_name, g.state_province_id AS geo_state_province_id, g.state_province_name,
       g.sales_territory, g.country_id, g.country_name, g.continent
FROM current_customers c LEFT JOIN geography g ON g.city_id = c.delivery_city_id
