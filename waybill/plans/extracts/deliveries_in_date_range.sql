SELECT * FROM flat_deliveries WHERE order_ts::DATE BETWEEN DATE '2024-06-03' AND DATE '2024-06-16'
