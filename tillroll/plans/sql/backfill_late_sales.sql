SELECT ss_sold_date_sk,
       sum(ss_net_paid_inc_tax) FILTER (received_at < '2000-12-01')::DECIMAL(28,2)
           AS published_total,
       sum(ss_net_paid_inc_tax)::DECIMAL(28,2) AS total,
       count(*) FILTER (received_at >= '2000-12-01') AS added_rows,
       CASE WHEN published_total IS NULL THEN 'new' WHEN added_rows > 0 THEN 'restated'
            ELSE 'unchanged' END AS status
FROM store_sales
WHERE ss_sold_date_sk IS NOT NULL AND ss_net_paid_inc_tax IS NOT NULL
GROUP BY ss_sold_date_sk
