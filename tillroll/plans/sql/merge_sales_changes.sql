WITH deciding AS (
    SELECT *
    FROM store_sales_changes
    WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL AND change_type IN ('I', 'U', 'D')
    WINDOW latest_first AS (PARTITION BY ss_ticket_number, ss_item_sk ORDER BY change_id DESC)
    QUALIFY row_number() OVER latest_first = 1
)
SELECT ss_ticket_number, ss_item_sk, ss_sold_date_sk, ss_store_sk,
       ss_quantity, ss_net_paid, ss_net_paid_inc_tax
FROM store_sales ANTI JOIN deciding USING (ss_ticket_number, ss_item_sk)
UNION ALL
SELECT ss_ticket_number, ss_item_sk, ss_sold_date_sk, ss_store_sk,
       ss_quantity, ss_net_paid, ss_net_paid_inc_tax
FROM deciding
WHERE change_type <> 'D'
