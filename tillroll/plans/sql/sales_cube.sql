WITH dated AS (
    SELECT *,
           CASE WHEN ss_sold_date_sk < 2451485 THEN 0 WHEN ss_sold_date_sk < 2451547 THEN 1
                WHEN ss_sold_date_sk < 2451759 THEN 2 WHEN ss_sold_date_sk < 2451851 THEN 3
                ELSE 4 END AS sale_period
    FROM store_sales
    WHERE ss_sold_date_sk IS NOT NULL
), per_grouping AS (
    SELECT *, unnest(['all', 'period', 'store', 'item', 'period_store', 'period_item', 'store_item',
                      'period_store_item']) AS grouped_by
    FROM dated
)
SELECT grouped_by,
       CASE WHEN grouped_by LIKE '%period%' THEN sale_period END AS period,
       CASE WHEN grouped_by LIKE '%store%' THEN s.ss_store_sk END AS ss_store_sk,
       CASE WHEN grouped_by LIKE '%item%' THEN s.ss_item_sk END AS ss_item_sk,
       count(*) AS sale_rows,
       sum(ss_quantity)::BIGINT AS quantity,
       sum(ss_net_paid)::DECIMAL(28,2) AS net_paid,
       sum(ss_net_paid_inc_tax)::DECIMAL(28,2) AS net_paid_inc_tax
FROM per_grouping s
WHERE (grouped_by NOT LIKE '%store%' OR s.ss_store_sk IS NOT NULL)
  AND (grouped_by NOT LIKE '%item%' OR s.ss_item_sk IS NOT NULL)
GROUP BY 1, 2, 3, 4
