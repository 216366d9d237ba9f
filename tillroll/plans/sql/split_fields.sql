SELECT line_id,
       nullif(f[10], '') AS ss_ticket_number,
       nullif(f[3], '') AS ss_item_sk,
       nullif(f[1], '') AS ss_sold_date_sk,
       nullif(f[8], '') AS ss_store_sk,
       nullif(f[11], '') AS ss_quantity,
       nullif(f[21], '') AS ss_net_paid,
       nullif(f[22], '') AS ss_net_paid_inc_tax
FROM (SELECT line_id, string_split(line, '|') AS f FROM store_sales_text)
