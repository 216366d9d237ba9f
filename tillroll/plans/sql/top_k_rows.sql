WITH totals AS (
    SELECT ss_item_sk, sum(ss_quantity)::BIGINT AS total
    FROM store_sales
    WHERE ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
    GROUP BY ALL
)
SELECT row_number() OVER best_first::INTEGER AS place, ss_item_sk, total
FROM totals
WINDOW best_first AS (ORDER BY total DESC, ss_item_sk::VARCHAR)
QUALIFY place <= 10
