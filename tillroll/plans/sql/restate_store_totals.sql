WITH deciding AS (
    SELECT *
    FROM store_sales_changes
    WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL AND change_type IN ('I', 'U', 'D')
    WINDOW latest_first AS (PARTITION BY ss_ticket_number, ss_item_sk ORDER BY change_id DESC)
    QUALIFY row_number() OVER latest_first = 1
), both_states (ss_sold_date_sk, ss_store_sk, paid_before, paid_after) AS (
    SELECT ss_sold_date_sk, ss_store_sk, ss_net_paid, 0 FROM store_sales
    UNION ALL
    SELECT ss_sold_date_sk, ss_store_sk, 0, ss_net_paid
    FROM store_sales ANTI JOIN deciding USING (ss_ticket_number, ss_item_sk)
    UNION ALL
    SELECT ss_sold_date_sk, ss_store_sk, 0, ss_net_paid FROM deciding WHERE change_type <> 'D'
)
SELECT ss_store_sk,
       sum(paid_before)::DECIMAL(28,2) AS total_before,
       sum(paid_after)::DECIMAL(28,2) AS total_after,
       sum(paid_after - paid_before)::DECIMAL(28,2) AS adjustment
FROM both_states
WHERE ss_store_sk IS NOT NULL AND paid_before IS NOT NULL AND paid_after IS NOT NULL
  AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
GROUP BY ALL
