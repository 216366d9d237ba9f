WITH totals AS (
    SELECT ss_item_sk, sum(ss_net_paid)::DECIMAL(28,2) AS total
    FROM store_sales
    WHERE ss_item_sk IS NOT NULL AND ss_net_paid IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total DESC, ss_item_sk::VARCHAR) AS line_no,
       concat(ss_item_sk, chr(9), total) AS line
FROM totals
