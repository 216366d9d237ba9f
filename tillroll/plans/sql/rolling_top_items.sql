WITH covered AS (
    SELECT ss_item_sk, ss_quantity,
           try_cast(ss_sold_date_sk::HUGEINT + unnest(range(28)) AS BIGINT) AS window_end
    FROM store_sales
    WHERE ss_sold_date_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
), totals AS (
    SELECT window_end, ss_item_sk, sum(ss_quantity)::BIGINT AS total
    FROM covered
    WHERE (window_end::HUGEINT + 1) % 7 = 0
    GROUP BY ALL
)
SELECT window_end, row_number() OVER best_first::INTEGER AS place, ss_item_sk, total
FROM totals
WINDOW best_first AS (PARTITION BY window_end ORDER BY total DESC, ss_item_sk::VARCHAR)
QUALIFY place <= 10
