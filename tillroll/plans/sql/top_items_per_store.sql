WITH totals AS (
    SELECT ss_store_sk, ss_item_sk, sum(ss_quantity)::BIGINT AS total
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
    GROUP BY ALL
)
SELECT ss_store_sk, row_number() OVER best_first::INTEGER AS place, ss_item_sk, total
FROM totals
WINDOW best_first AS (PARTITION BY ss_store_sk ORDER BY total DESC, ss_item_sk::VARCHAR)
QUALIFY place <= 10
