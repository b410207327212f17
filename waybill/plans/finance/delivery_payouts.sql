WITH facts AS (FROM fct_deliveries)
SELECT delivery_id, courier_id, settlement_year, settlement_month, order_sum, tier, payout,
       share_payout < payout AS at_minimum
FROM ${priced_facts}
