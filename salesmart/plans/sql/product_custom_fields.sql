-- uses: current_stock_items
SELECT stock_item_id,
       CASE WHEN st = 'ok' THEN json_extract_string(custom_fields, '$.CountryOfManufacture') END AS manufacturer,
       CASE WHEN st = 'ok' AND json_type(custom_fields, '$.Tags') = 'ARRAY'
            THEN CAST(json_extract(custom_fields, '$.Tags') AS VARCHAR[]) END AS tags,
       st AS parse_status
FROM (SELECT *, CASE WHEN custom_fields IS NULL THEN 'null'
                     WHEN json_valid(custom_fields) AND json_type(custom_fields) = 'OBJECT' THEN 'ok'
                     ELSE 'invalid' END AS st
      FROM current_stock_items)
