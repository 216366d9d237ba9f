SELECT s_store_sk AS ss_store_sk, max(s_floor_space) AS s_floor_space
FROM store
WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL
GROUP BY ALL
