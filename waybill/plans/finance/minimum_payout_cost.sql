WITH facts AS (FROM fct_deliveries)
SELECT settlement_year, settlement_month, tier, count(DISTINCT courier_id) AS couriers, count(*) AS deliveries,
       count(*) FILTER (share_payout < payout) AS raised_deliveries,
       round(sum(payout), 5) AS payout_sum, round(sum(payout - share_payout), 5) AS top_up_sum
FROM ${priced_facts}
GROUP BY settlement_year, settlement_month, tier
