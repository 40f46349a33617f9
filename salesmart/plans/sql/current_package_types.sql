-- Newest version of each package_types row: greatest last_edited_when, then the latest landing date.
SELECT * FROM package_types
QUALIFY row_number() OVER (
  PARTITION BY package_type_id
  ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1
