-- uses: current_special_deals
SELECT a.buying_group_id, a.special_deal_id AS deal_a, b.special_deal_id AS deal_b,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS overlap_days
FROM current_special_deals a JOIN current_special_deals b
  ON a.buying_group_id = b.buying_group_id AND a.special_deal_id < b.special_deal_id
WHERE a.start_date <= a.end_date AND b.start_date <= b.end_date
  AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
