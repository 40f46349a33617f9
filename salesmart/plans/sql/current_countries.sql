-- Newest version of each countries row: greatest last_edited_when, then the latest landing date.
SELECT * FROM countries
QUALIFY row_number() OVER (
  PARTITION BY country_id
  ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1
