WITH counted AS (
    SELECT ss_store_sk, ss_ticket_number, ss_item_sk, ss_net_paid AS paid
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
), cancelled AS (
    SELECT * FROM counted WHERE paid > 0 AND ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL
    INTERSECT ALL
    SELECT * REPLACE (-paid AS paid) FROM counted
)
SELECT ss_store_sk,
       coalesce(sum(paid) FILTER (paid > 0), 0)::DECIMAL(28,2) AS sold,
       coalesce(-sum(paid) FILTER (paid < 0), 0)::DECIMAL(28,2) AS refunded,
       coalesce(max(voids), 0)::DECIMAL(28,2) AS voided,
       refunded / nullif(sold, 0) AS refund_rate
FROM counted
LEFT JOIN (SELECT ss_store_sk, sum(paid) AS voids FROM cancelled GROUP BY ALL) USING (ss_store_sk)
GROUP BY ss_store_sk
