WITH counted_lines AS (
    SELECT restaurant_id, restaurant_name, order_date AS settlement_date, sale.*
    FROM fct_product_sales sale
    JOIN (FROM dm_orders WHERE order_status = 'CLOSED') closed ON closed.id = sale.order_id
    JOIN dm_timestamps moment ON moment.id = closed.timestamp_id
    JOIN (FROM dm_restaurants WHERE active_to > TIMESTAMP '2024-07-01') active ON active.id = closed.restaurant_id
)
SELECT restaurant_id, restaurant_name, settlement_date, count(DISTINCT order_id)::INTEGER AS orders_count,
       try_cast(sum(total_sum) AS DECIMAL(19, 5)) AS orders_total_sum,
       try_cast(sum(bonus_payment) AS DECIMAL(19, 5)) AS orders_bonus_payment_sum,
       try_cast(sum(bonus_grant) AS DECIMAL(19, 5)) AS orders_bonus_granted_sum,
       try_cast(round(sum(0.25 * total_sum), 5) AS DECIMAL(19, 5)) AS order_processing_fee,
       try_cast(round(sum(0.75 * total_sum - bonus_payment), 5) AS DECIMAL(19, 5)) AS restaurant_reward_sum
FROM counted_lines
GROUP BY restaurant_id, restaurant_name, settlement_date
