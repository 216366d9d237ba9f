WITH totals AS (
    SELECT ss_customer_sk, sum(ss_net_paid)::DECIMAL(28,2) AS total,
           count(DISTINCT ss_ticket_number) AS tickets, count(DISTINCT ss_store_sk) AS stores
    FROM store_sales
    WHERE ss_customer_sk IS NOT NULL AND ss_net_paid IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
    GROUP BY ALL
)
SELECT row_number() OVER best_first::INTEGER AS place, ss_customer_sk, total, tickets, stores
FROM totals
WINDOW best_first AS (ORDER BY total DESC, ss_customer_sk::VARCHAR)
QUALIFY place <= 100
