WITH totals AS (
    SELECT ss_item_sk, sum(ss_net_paid)::DECIMAL(28,2) AS total
    FROM store_sales
    WHERE ss_item_sk IS NOT NULL AND ss_net_paid IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT ss_item_sk, row_number() OVER best_first AS place, total,
           sum(total) OVER best_first::DECIMAL(28,2) AS running_total, sum(total) OVER () AS revenue
    FROM totals
    WHERE total > 0
    WINDOW best_first AS (ORDER BY total DESC, ss_item_sk::VARCHAR)
)
SELECT ss_item_sk, place, total, running_total,
       CASE WHEN (running_total - total) * 100 < revenue * 80 THEN 'A'
            WHEN (running_total - total) * 100 < revenue * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
