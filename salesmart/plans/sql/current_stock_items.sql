-- Newest version of each stock_items row: greatest last_edited_when, then the latest landing date.
SELECT * FROM stock_items
QUALIFY row_number() OVER (
  PARTITION BY stock_item_id
  ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1
