-- uses: scheduled_promotions
SELECT a.promotion_id AS overridden_id, b.promotion_id AS winning_id, product_id,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
       (overlap_end - overlap_start + 1)::INT AS overlap_days
FROM scheduled_promotions a JOIN scheduled_promotions b USING (product_id)
WHERE a.promotion_id < b.promotion_id AND overlap_days > 0
