WITH totals AS (
    SELECT ss_store_sk, sum(ss_net_paid)::DECIMAL(28,2) AS total
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
    GROUP BY ALL
), items AS (
    SELECT ss_item_sk, sum(ss_quantity)::BIGINT AS total
    FROM store_sales
    WHERE ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
    GROUP BY ALL
), days AS (
    SELECT ss_sold_date_sk, sum(ss_net_paid_inc_tax)::DECIMAL(28,2) AS total
    FROM store_sales
    WHERE ss_sold_date_sk IS NOT NULL AND ss_net_paid_inc_tax IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
    GROUP BY ALL
), floors AS (
    SELECT s_store_sk AS ss_store_sk, max(s_floor_space) AS floor_space
    FROM store
    WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL
    GROUP BY ALL
), trading AS (
    SELECT ss_store_sk, total, coalesce(floor_space, 0) AS s_floor_space
    FROM totals LEFT JOIN floors USING (ss_store_sk)
    WHERE total > 0
), stacked (ranking, ranked_key, total) AS (
    SELECT 'stores', * FROM totals
    UNION ALL SELECT 'items', * FROM items
    UNION ALL SELECT 'days', * FROM days
)
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY total DESC)::INTEGER AS place,
       max(ranked_key::VARCHAR)::BIGINT AS ranked_key, total, NULL::BIGINT AS s_floor_space
FROM stacked
GROUP BY ranking, total
QUALIFY place <= 10
UNION ALL
SELECT 'floor_space', row_number() OVER largest_first::INTEGER AS place, *
FROM trading
WINDOW largest_first AS (ORDER BY s_floor_space DESC, total DESC, ss_store_sk::VARCHAR)
QUALIFY place <= 10
