-- uses: current_cities, current_state_provinces, current_countries
-- Cities with an unbroken city -> state -> country chain.
SELECT c.city_id, c.city_name, c.state_province_id, s.state_province_name, s.sales_territory,
       s.country_id, k.country_name, k.continent
FROM current_cities c
JOIN current_state_provinces s ON s.state_province_id = c.state_province_id
JOIN current_countries k ON k.country_id = s.country_id
