WITH ids AS (
    SELECT s_store_sk AS ss_store_sk, max(s_store_id) AS s_store_id
    FROM store
    WHERE s_store_id IS NOT NULL
    GROUP BY ALL
)
SELECT s_store_id, row_number() OVER (ORDER BY sum(ss_net_paid) DESC, s_store_id) AS place,
       count(DISTINCT ss_store_sk) AS store_keys, sum(ss_net_paid)::DECIMAL(28,2) AS total
FROM store_sales JOIN ids USING (ss_store_sk)
WHERE ss_net_paid IS NOT NULL
GROUP BY s_store_id
