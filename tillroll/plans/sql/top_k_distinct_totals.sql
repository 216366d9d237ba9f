WITH totals AS (
    SELECT ss_item_sk, sum(ss_quantity)::BIGINT AS total
    FROM store_sales
    WHERE ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total DESC)::INTEGER AS place,
       max(ss_item_sk::VARCHAR)::BIGINT AS ss_item_sk, total
FROM totals
GROUP BY total
QUALIFY place <= 10
