SELECT ss_ticket_number, ss_item_sk, ss_sold_date_sk, ss_store_sk,
       ss_quantity, ss_net_paid, ss_net_paid_inc_tax
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM store_sales)
