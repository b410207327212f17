WITH tiers AS (
    SELECT DISTINCT courier_id, settlement_year * 12 + settlement_month - 1 AS month_no, tier FROM ${delivery_payouts}
)
SELECT month_no // 12 AS settlement_year, month_no % 12 + 1 AS settlement_month,
       coalesce(earlier.tier, 0) AS from_tier, coalesce(tiers.tier, 0) AS to_tier, count(*) AS couriers
FROM tiers FULL JOIN (SELECT * REPLACE (month_no + 1 AS month_no) FROM tiers) earlier USING (courier_id, month_no)
WHERE month_no <= (SELECT max(month_no) FROM tiers)
GROUP BY ALL
