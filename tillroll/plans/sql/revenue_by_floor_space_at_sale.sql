WITH ids AS (
    SELECT s_store_sk AS ss_store_sk, max(s_store_id) AS s_store_id
    FROM store
    WHERE s_store_id IS NOT NULL
    GROUP BY ALL
), sized AS (
    SELECT s_store_id, ss_sold_date_sk, ss_net_paid,
           (SELECT coalesce(max(v.s_floor_space), 0)
            FROM store v
            WHERE v.s_store_id = ids.s_store_id
              AND coalesce(s_rec_start_date - DATE '1970-01-01' + 2440588 <= ss_sold_date_sk, true)
              AND coalesce(s_rec_end_date - DATE '1970-01-01' + 2440588 >= ss_sold_date_sk, true)
           ) AS s_floor_space
    FROM store_sales JOIN ids USING (ss_store_sk)
    WHERE ss_sold_date_sk IS NOT NULL AND ss_net_paid IS NOT NULL
)
SELECT s_store_id, s_floor_space, count(*) AS sale_rows,
       count(DISTINCT ss_sold_date_sk) AS trading_days, sum(ss_net_paid)::DECIMAL(28,2) AS total
FROM sized
GROUP BY ALL
