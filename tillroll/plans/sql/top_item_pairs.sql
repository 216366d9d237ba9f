WITH held AS (
    SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item
    FROM store_sales
    WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity > 0
), supported AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS support FROM held
), pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS tickets,
           a.support AS tickets_a, b.support AS tickets_b
    FROM supported a JOIN supported b ON a.ticket = b.ticket AND a.item < b.item
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY tickets DESC, item_a, item_b)::INTEGER AS place, *
FROM pairs
QUALIFY place <= 100
