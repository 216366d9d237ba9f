WITH fits AS (
    SELECT ss_item_sk, count(*) AS sale_rows,
           regr_slope(ln(ss_quantity), ln(ss_sales_price)) AS slope
    FROM store_sales
    WHERE ss_item_sk IS NOT NULL AND ss_quantity > 0 AND ss_sales_price > 0
    GROUP BY ss_item_sk
    HAVING count(*) >= 10 AND count(DISTINCT ss_sales_price) >= 2
)
SELECT ss_item_sk, sale_rows, CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS elasticity
FROM fits
