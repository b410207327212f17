SELECT row_number() OVER (ORDER BY order_ts, delivery_id) AS row_no, *
FROM fct_deliveries
QUALIFY row_no BETWEEN 501 AND 550
