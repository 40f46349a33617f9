-- Newest version of each cities row: greatest last_edited_when, then the latest landing date.
SELECT * FROM cities
QUALIFY row_number() OVER (
  PARTITION BY city_id
  ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1
