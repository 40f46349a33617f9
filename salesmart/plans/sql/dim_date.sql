SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '1750-01-01', make_date(year(greatest(
        (SELECT max(invoice_date) FROM invoices), (SELECT max(account_opened_date) FROM customers))), 12, 31)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS d)
