WITH priced AS (
    SELECT * FROM store_sales WHERE ss_item_sk IS NOT NULL AND ss_sales_price > 0
), items AS (
    SELECT ss_item_sk, list_sort(list(ss_sales_price))[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT ss_item_sk, ss_sales_price, count(*) AS sale_rows,
       coalesce(sum(ss_net_paid), 0)::DECIMAL(28,2) AS total,
       min(ss_sold_date_sk) AS first_day, max(ss_sold_date_sk) AS last_day,
       median_price, ss_sales_price / median_price AS price_ratio
FROM priced JOIN items USING (ss_item_sk)
WHERE abs(ss_sales_price - median_price) >= least(ss_sales_price, median_price)
GROUP BY ALL
