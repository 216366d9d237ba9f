WITH entries AS (
    SELECT ss_customer_sk, ss_item_sk, ss_sold_date_sk AS day, ss_quantity < 0 AS is_refund,
           ss_ticket_number AS ticket, ss_store_sk AS store, abs(sum(ss_quantity)) AS units
    FROM store_sales WHERE ss_quantity <> 0 GROUP BY ALL
), ledger AS (
    SELECT *, sum(if(is_refund, 0, units)) OVER so_far AS bought,
           sum(if(is_refund, units, 0)) OVER so_far AS refunded
    FROM entries WHERE COLUMNS(*) IS NOT NULL
    WINDOW so_far AS (PARTITION BY ss_customer_sk, ss_item_sk ORDER BY day, is_refund, ticket, store)
), covered AS (
    SELECT *, refunded - greatest(max(refunded - bought) OVER so_far, 0) AS taken
    FROM ledger WHERE is_refund
    WINDOW so_far AS (PARTITION BY ss_customer_sk, ss_item_sk ORDER BY refunded)
), refunds AS (
    SELECT *, lag(taken, 1, 0) OVER (PARTITION BY ss_customer_sk, ss_item_sk ORDER BY refunded) AS taken_before
    FROM covered
), matches(ss_customer_sk, ss_item_sk, refund_date, refund_ticket, refund_store, sale_date, sale_ticket, sale_store, units) AS (
    SELECT ss_customer_sk, ss_item_sk, r.day, r.ticket, r.store, p.day, p.ticket, p.store,
           least(r.taken, p.bought) - greatest(r.taken_before, p.bought - p.units)
    FROM refunds r JOIN ledger p USING (ss_customer_sk, ss_item_sk) WHERE NOT p.is_refund
    UNION ALL
    SELECT ss_customer_sk, ss_item_sk, day, ticket, store, NULL, NULL, NULL,
           units - coalesce(taken - taken_before, 0)
    FROM entries NATURAL LEFT JOIN refunds WHERE is_refund
)
SELECT * REPLACE (units::BIGINT AS units) FROM matches WHERE units > 0
