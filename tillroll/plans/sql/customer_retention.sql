WITH purchases AS (
    SELECT ss_customer_sk, ss_net_paid,
           DATE '1970-01-01' + (ss_sold_date_sk - 2440588)::INTEGER AS sold_on
    FROM store_sales
    WHERE ss_customer_sk IS NOT NULL AND ss_net_paid > 0
      AND ss_sold_date_sk BETWEEN 1721426 AND 5373484  -- the years 1 to 9999
), members AS (
    SELECT ss_customer_sk, date_trunc('month', min(sold_on))::DATE AS cohort
    FROM purchases
    GROUP BY ALL
), cohorts AS (
    SELECT cohort, count(*) AS size FROM members GROUP BY ALL
)
SELECT cohort, date_diff('month', cohort, sold_on)::INTEGER AS months_later,
       count(DISTINCT ss_customer_sk) AS customers, sum(ss_net_paid)::DECIMAL(28,2) AS total,
       customers / max(size) AS retention
FROM purchases JOIN members USING (ss_customer_sk) JOIN cohorts USING (cohort)
GROUP BY cohort, months_later
