SELECT ss_item_sk, sum(ss_quantity)::BIGINT AS total, count(*) AS sale_rows,
       max(received_at) AS last_received_at
FROM store_sales
WHERE ss_sold_date_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
GROUP BY ALL
