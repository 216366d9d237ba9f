WITH totals AS (
    SELECT try_cast(ss_sold_date_sk::HUGEINT - (ss_sold_date_sk % 7 + 7) % 7 AS BIGINT)
               AS week_start,
           ss_item_sk, sum(ss_quantity)::BIGINT AS total
    FROM store_sales
    WHERE week_start IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
    GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY total DESC)::INTEGER AS place,
       max(ss_item_sk::VARCHAR)::BIGINT AS ss_item_sk, total
FROM totals
GROUP BY week_start, total
QUALIFY place <= 10
