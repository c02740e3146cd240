-- uses: clean_sales, yearly_holidays
-- Centres each column within its pair, and then removes the terms from one another in turn.
WITH observed AS (
    SELECT store_id, product_id, ln(1 + quantity::DOUBLE) AS y, (discount_pct * 10000)::DOUBLE AS d,
           (isodow(date) >= 6)::DOUBLE AS w, (strftime(date, '%m-%d') IN (FROM yearly_holidays))::DOUBLE AS h
    FROM clean_sales WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
),
centred AS (
    SELECT y, d - avg(d) OVER pair AS d, w - avg(w) OVER pair AS w, h - avg(h) OVER pair AS h
    FROM observed WINDOW pair AS (PARTITION BY store_id, product_id)
),
sums AS (
    SELECT count(*) AS sale_rows, nullif(sum(d * d), 0) AS dd, sum(d * w) AS dw, sum(d * h) AS dh, sum(d * y) AS dy,
           sum(w * w) AS ww, sum(w * h) AS wh, sum(w * y) AS wy, sum(h * h) AS hh, sum(h * y) AS hy
    FROM centred
),
without_discount AS (
    SELECT *, ww - dw * dw / dd AS ww1, wh - dw * dh / dd AS wh1, wy - dw * dy / dd AS wy1,
           hh - dh * dh / dd AS hh1, hy - dh * dy / dd AS hy1
    FROM sums
),
solved AS (
    SELECT sale_rows,
           CASE WHEN ww1 > 1e-10 * ww AND hh1 - wh1 * wh1 / ww1 > 1e-10 * hh
                THEN (hy1 - wh1 * wy1 / ww1) / (hh1 - wh1 * wh1 / ww1) END AS holiday,
           (wy1 - wh1 * holiday) / ww1 AS weekend,
           10000 * (dy - dw * weekend - dh * holiday) / dd AS discount
    FROM without_discount
)
SELECT unnest(['discount', 'weekend', 'holiday']) AS term, unnest([discount, weekend, holiday]) AS coefficient,
       sale_rows
FROM solved
