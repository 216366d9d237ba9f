WITH floors AS (
    SELECT s_store_sk AS ss_store_sk, max(s_floor_space) AS floor_space
    FROM store
    WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT coalesce(floor_space - (floor_space % 20000 + 20000) % 20000, 0) AS band_start,
           ss_item_sk, sum(ss_quantity)::BIGINT AS total,
           count(DISTINCT ss_store_sk) AS selling_stores
    FROM store_sales LEFT JOIN floors USING (ss_store_sk)
    WHERE ss_store_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
    GROUP BY ALL
)
SELECT band_start, row_number() OVER best_first::INTEGER AS place, ss_item_sk, total, selling_stores
FROM totals
WINDOW best_first AS (PARTITION BY band_start ORDER BY total DESC, ss_item_sk::VARCHAR)
QUALIFY place <= 10
