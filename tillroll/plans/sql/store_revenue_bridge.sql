WITH seasons AS (
    SELECT ss_store_sk, CASE WHEN ss_quantity > 0 THEN ss_item_sk END AS item,
           ss_sold_date_sk >= 2451759 AS is_later,
           sum(ss_net_paid) AS paid, sum(ss_quantity) AS units
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
      AND (ss_sold_date_sk BETWEEN 2451392 AND 2451484
           OR ss_sold_date_sk BETWEEN 2451759 AND 2451850)
    GROUP BY ALL
), items AS (
    SELECT coalesce(e.ss_store_sk, l.ss_store_sk) AS ss_store_sk, e.paid AS before, l.paid AS after,
           e.item IS NOT NULL AS was_sold, l.item IS NOT NULL AS is_sold,
           coalesce(l.paid, 0) - coalesce(e.paid, 0) AS change,
           (l.units - e.units) * (e.paid / e.units) AS volume,
           (l.paid / l.units - e.paid / e.units) * l.units AS price
    FROM (FROM seasons WHERE NOT is_later) e
    FULL JOIN (FROM seasons WHERE is_later) l
      ON e.ss_store_sk = l.ss_store_sk AND e.item = l.item
)
SELECT ss_store_sk,
       coalesce(sum(before), 0)::DECIMAL(28,2) AS total_before,
       coalesce(sum(after), 0)::DECIMAL(28,2) AS total_after,
       coalesce(sum(volume) FILTER (was_sold AND is_sold), 0) AS volume_effect,
       coalesce(sum(price) FILTER (was_sold AND is_sold), 0) AS price_effect,
       coalesce(sum(change) FILTER (is_sold AND NOT was_sold), 0)::DECIMAL(28,2) AS new_items,
       coalesce(sum(change) FILTER (was_sold AND NOT is_sold), 0)::DECIMAL(28,2) AS dropped_items,
       coalesce(sum(change) FILTER (NOT was_sold AND NOT is_sold), 0)::DECIMAL(28,2) AS other_rows
FROM items
GROUP BY ALL
