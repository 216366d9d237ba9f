WITH stores AS (
    SELECT ss_store_sk, sum(ss_net_paid)::DECIMAL(28,2) AS total,
           coalesce(sum(ss_ext_discount_amt), 0)::DECIMAL(28,2) AS discounts,
           coalesce(sum(ss_coupon_amt), 0)::DECIMAL(28,2) AS coupons,
           (sum(ss_net_paid) - sum(ss_ext_wholesale_cost))::DECIMAL(28,2) AS profit
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL AND ss_ext_wholesale_cost IS NOT NULL
      AND ss_sold_date_sk BETWEEN 2451392 AND 2451894
    GROUP BY ALL
)
SELECT *, CASE WHEN total > 0 THEN profit / total END AS margin,
       row_number() OVER (ORDER BY total DESC, ss_store_sk::VARCHAR) AS place_by_total,
       row_number() OVER (ORDER BY profit DESC, ss_store_sk::VARCHAR) AS place_by_profit
FROM stores
