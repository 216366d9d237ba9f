WITH tickets AS (
    SELECT ss_store_sk, ss_ticket_number, sum(ss_net_paid)::DECIMAL(28,2) AS value
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_ticket_number IS NOT NULL AND ss_net_paid IS NOT NULL
    GROUP BY ALL
)
SELECT ss_store_sk, count(*) AS tickets, sum(value)::DECIMAL(28,2) AS total,
       list_sort(list(value))[(count(*) + 1) // 2] AS median_value,
       list_sort(list(value))[(9 * count(*) + 9) // 10] AS p90_value,
       max(value) AS max_value
FROM tickets
GROUP BY ss_store_sk
