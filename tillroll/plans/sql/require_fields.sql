SELECT ss_ticket_number, ss_item_sk, ss_sold_date_sk, ss_store_sk,
       ss_quantity, ss_net_paid, ss_net_paid_inc_tax
FROM store_sales
WHERE ss_sold_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
