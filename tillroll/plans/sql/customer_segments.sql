WITH customers AS (
    SELECT ss_customer_sk, max(ss_sold_date_sk) AS last_day,
           count(DISTINCT ss_sold_date_sk) AS shopping_days,
           sum(ss_net_paid)::DECIMAL(28,2) AS total
    FROM store_sales
    WHERE ss_customer_sk IS NOT NULL AND ss_net_paid IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
    GROUP BY ALL
), below AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY last_day) - 1 AS earlier,
           rank() OVER (ORDER BY shopping_days) - 1 AS rarer,
           rank() OVER (ORDER BY total) - 1 AS smaller
    FROM customers
)
SELECT ss_customer_sk, last_day, shopping_days, total,
       (1 + 5 * earlier // n)::INTEGER AS recency,
       (1 + 5 * rarer // n)::INTEGER AS frequency,
       (1 + 5 * smaller // n)::INTEGER AS spending,
       CASE WHEN recency >= 4 AND frequency >= 4 AND spending >= 4 THEN 'best'
            WHEN recency <= 2 AND spending >= 4 THEN 'lapsing'
            WHEN recency <= 2 THEN 'dormant'
            WHEN recency >= 4 AND shopping_days = 1 THEN 'new'
            ELSE 'regular' END AS segment
FROM below
