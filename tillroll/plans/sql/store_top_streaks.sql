WITH RECURSIVE weekly AS (
    SELECT ss_store_sk, sum(ss_net_paid) AS total,
           try_cast(ss_sold_date_sk::HUGEINT - (ss_sold_date_sk % 7 + 7) % 7 AS BIGINT) AS week
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND week IS NOT NULL AND ss_net_paid IS NOT NULL
    GROUP BY ALL
), leaders AS MATERIALIZED (
    SELECT ss_store_sk, week,
           row_number() OVER (PARTITION BY week ORDER BY total DESC, ss_store_sk::VARCHAR) AS place
    FROM weekly
    QUALIFY place <= 10
), runs AS (
    SELECT ss_store_sk, week AS first_week, 1::BIGINT AS weeks, place FROM leaders
    UNION ALL
    SELECT r.ss_store_sk, first_week, weeks + 1, l.place
    FROM runs r
    JOIN leaders l ON l.ss_store_sk = r.ss_store_sk AND l.week = first_week + 7 * weeks::HUGEINT
)
SELECT ss_store_sk, count(DISTINCT first_week) AS weeks_in_top, min(place)::INTEGER AS best_place,
       max(weeks) AS longest_run, first(first_week ORDER BY weeks DESC, first_week) AS run_start
FROM runs
GROUP BY ALL
