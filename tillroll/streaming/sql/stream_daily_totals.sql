SELECT ss_sold_date_sk,
       count(*) FILTER (NOT late) AS on_time_rows,
       coalesce(sum(ss_net_paid_inc_tax) FILTER (NOT late), 0)::DECIMAL(28,2) AS total,
       count(*) FILTER (late) AS late_rows,
       coalesce(sum(ss_net_paid_inc_tax) FILTER (late), 0)::DECIMAL(28,2) AS late_total
FROM (SELECT *, received_at::DATE - DATE '1970-01-01' + 2440588 - 2 > ss_sold_date_sk AS late
      FROM store_sales)
WHERE ss_sold_date_sk IS NOT NULL AND ss_net_paid_inc_tax IS NOT NULL
GROUP BY ss_sold_date_sk
