WITH sold AS (
    SELECT ss_item_sk, ss_promo_sk, ss_quantity,
           ss_net_paid::DECIMAL(28,2) - ss_ext_wholesale_cost AS earned
    FROM store_sales
    WHERE ss_item_sk IS NOT NULL AND ss_quantity > 0 AND earned IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
), usual AS (
    SELECT ss_item_sk, avg(ss_quantity) AS usual_units, avg(earned) AS usual_profit
    FROM sold
    WHERE ss_promo_sk IS NULL
    GROUP BY ALL
)
SELECT ss_promo_sk, count(DISTINCT ss_item_sk) AS items, count(*) AS sale_rows,
       sum(ss_quantity)::BIGINT AS units, sum(usual_units) AS expected_units,
       sum(earned)::DECIMAL(28,2) AS profit, sum(usual_profit) AS expected_profit,
       units / expected_units AS lift
FROM sold JOIN usual USING (ss_item_sk)
WHERE ss_promo_sk IS NOT NULL
GROUP BY ss_promo_sk
