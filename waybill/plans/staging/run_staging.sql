WITH runs AS (
    SELECT feed_name, run_ts, count(*) AS responses,
           coalesce(sum(records) FILTER (is_counted AND page_offset < end_offset), 0)::BIGINT AS records_landed
    FROM ${counted_pages}
    WHERE feed_name = 'couriers' OR (feed_name = 'deliveries' AND to_ts IS NULL)
    GROUP BY ALL
)
SELECT *, (if(feed_name = 'couriers', (SELECT count(*) FROM raw_couriers), (SELECT count(*) FROM raw_deliveries))
           + sum(records_landed) OVER (PARTITION BY feed_name ORDER BY run_ts))::BIGINT AS log_rows
FROM runs
