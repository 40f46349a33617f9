-- Newest version of each special_deals row: greatest last_edited_when, then the latest landing date.
SELECT * FROM special_deals
QUALIFY row_number() OVER (
  PARTITION BY special_deal_id
  ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1
