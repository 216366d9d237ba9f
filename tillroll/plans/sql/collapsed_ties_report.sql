WITH totals AS (
    SELECT ss_item_sk, sum(ss_quantity)::BIGINT AS total
    FROM store_sales
    WHERE ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
    GROUP BY ALL
)
SELECT ss_item_sk, total,
       dense_rank() OVER (ORDER BY total DESC)::INTEGER AS place,
       count(*) OVER (PARTITION BY total) AS tied_items,
       ss_item_sk::VARCHAR = max(ss_item_sk::VARCHAR) OVER (PARTITION BY total) AS shown
FROM totals
QUALIFY place <= 100
