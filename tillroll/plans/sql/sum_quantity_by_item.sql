SELECT ss_item_sk, sum(ss_quantity)::BIGINT AS total
FROM store_sales
WHERE ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
  AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
GROUP BY ALL
