SELECT courier_id, order_ts::DATE - to_days(days_back) AS window_start, count(*) AS deliveries,
       sum(rate) / count(*) AS rate_avg
FROM (SELECT *, unnest(range(7))::INTEGER AS days_back FROM fct_deliveries)
GROUP BY courier_id, window_start
HAVING count(*) >= 3 AND sum(rate) < 4 * count(*)
