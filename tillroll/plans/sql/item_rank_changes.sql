WITH earlier AS (
    SELECT ss_item_sk, sum(ss_quantity)::BIGINT AS total
    FROM store_sales
    WHERE ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451484
    GROUP BY ALL
), later AS (
    SELECT ss_item_sk, sum(ss_quantity)::BIGINT AS total
    FROM store_sales
    WHERE ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451759 AND 2451850
    GROUP BY ALL
)
SELECT ss_item_sk, e.total AS total_before, l.total AS total_after,
       e.place AS rank_before, l.place AS rank_after, e.place - l.place AS places_gained
FROM (SELECT *, rank() OVER (ORDER BY total DESC) AS place FROM earlier) e
FULL JOIN (SELECT *, rank() OVER (ORDER BY total DESC) AS place FROM later) l USING (ss_item_sk)
