WITH lags AS (
    SELECT if(previous IS NULL, 'first', 'correction') AS version_kind,
           greatest(ceil((epoch_us(update_ts) - epoch_us(order_ts)) / 86400000000), 0)::INTEGER AS lag_days,
           count(*) AS versions
    FROM ${changed_versions}
    GROUP BY ALL
)
SELECT *, sum(versions) OVER (PARTITION BY version_kind ORDER BY lag_days)
              / sum(versions) OVER (PARTITION BY version_kind) AS covered_share,
       lag_days <= 7 AS within_lookback
FROM lags
