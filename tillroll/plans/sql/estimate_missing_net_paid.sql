WITH prices AS (
    SELECT ss_item_sk, sum(ss_net_paid)::DOUBLE / sum(ss_quantity) AS price
    FROM store_sales
    WHERE ss_quantity > 0 AND ss_net_paid IS NOT NULL
    GROUP BY ALL
), estimated AS (
    SELECT ss_store_sk, ss_net_paid,
           CASE WHEN ss_net_paid IS NULL
                THEN coalesce((ss_net_paid_inc_tax - ss_ext_tax)::DOUBLE, ss_quantity * price)
           END AS estimate
    FROM store_sales LEFT JOIN prices USING (ss_item_sk)
    WHERE ss_store_sk IS NOT NULL
)
SELECT ss_store_sk, coalesce(sum(ss_net_paid), 0)::DECIMAL(28,2) AS known_total,
       count(*) - count(ss_net_paid) AS missing_rows, count(estimate) AS estimated_rows,
       coalesce(sum(estimate) FILTER (estimate > 0), 0) AS missing_sales,
       coalesce(sum(estimate) FILTER (estimate < 0), 0) AS missing_refunds
FROM estimated
GROUP BY ss_store_sk
