-- uses: current_people
SELECT person_id AS sales_person_key, full_name, preferred_name, search_name,
       CAST(is_system_user AS BOOLEAN) AS is_system_user, CAST(is_employee AS BOOLEAN) AS is_employee,
       CAST(is_salesperson AS BOOLEAN) AS is_sales_person, phone_number, fax_number, email_address,
       2025 AS execution_year, 1 AS execution_month, 10 AS execution_day
FROM current_people
