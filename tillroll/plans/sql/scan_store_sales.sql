SELECT nullif(f[1], '') AS ss_sold_date_sk,
       nullif(f[2], '') AS ss_sold_time_sk,
       nullif(f[3], '') AS ss_item_sk,
       nullif(f[4], '') AS ss_customer_sk,
       nullif(f[5], '') AS ss_cdemo_sk,
       nullif(f[6], '') AS ss_hdemo_sk,
       nullif(f[7], '') AS ss_addr_sk,
       nullif(f[8], '') AS ss_store_sk,
       nullif(f[9], '') AS ss_promo_sk,
       nullif(f[10], '') AS ss_ticket_number,
       nullif(f[11], '') AS ss_quantity,
       nullif(f[12], '') AS ss_wholesale_cost,
       nullif(f[13], '') AS ss_list_price,
       nullif(f[14], '') AS ss_sales_price,
       nullif(f[15], '') AS ss_ext_discount_amt,
       nullif(f[16], '') AS ss_ext_sales_price,
       nullif(f[17], '') AS ss_ext_wholesale_cost,
       nullif(f[18], '') AS ss_ext_list_price,
       nullif(f[19], '') AS ss_ext_tax,
       nullif(f[20], '') AS ss_coupon_amt,
       nullif(f[21], '') AS ss_net_paid,
       nullif(f[22], '') AS ss_net_paid_inc_tax,
       nullif(f[23], '') AS ss_net_profit
FROM (SELECT line_id, string_split(line, '|') AS f FROM store_sales_text
      WHERE trim(line, ' ') <> '')
