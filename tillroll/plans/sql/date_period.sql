SELECT ss_ticket_number, ss_item_sk, ss_sold_date_sk, ss_net_paid_inc_tax,
       CASE WHEN ss_sold_date_sk < 2451485 THEN 0 WHEN ss_sold_date_sk < 2451547 THEN 1
            WHEN ss_sold_date_sk < 2451759 THEN 2 WHEN ss_sold_date_sk < 2451851 THEN 3
            ELSE 4 END AS period
FROM store_sales
WHERE ss_sold_date_sk IS NOT NULL
