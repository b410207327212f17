WITH spread AS (
    SELECT *, unnest(['restaurant_month', 'restaurant', 'month', 'total']) AS grain
    FROM ${settlement_report}
    WHERE settlement_date IS NOT NULL
)
SELECT grain, if(grain LIKE 'restaurant%', restaurant_id, NULL) AS restaurant_id,
       if(grain LIKE '%month', date_trunc('month', settlement_date)::DATE, NULL) AS month_start,
       sum(orders_count)::BIGINT AS orders_count, sum(orders_total_sum) AS orders_total_sum,
       sum(order_processing_fee) AS order_processing_fee, sum(restaurant_reward_sum) AS restaurant_reward_sum
FROM spread
GROUP BY ALL
