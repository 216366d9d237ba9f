WITH RECURSIVE held AS (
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
), links AS (
    SELECT unnest([item_a, item_b]) AS item, unnest([item_b, item_a]) AS other
    FROM pairs
    WHERE tickets >= 3 AND 5 * tickets >= tickets_a + tickets_b - tickets
), reached (origin, item) AS (
    SELECT item, item FROM held
    UNION
    SELECT origin, other FROM reached JOIN links USING (item) WHERE other > origin
)
SELECT item AS ss_item_sk, min(origin) AS family,
       count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY item
