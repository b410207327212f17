WITH RECURSIVE holdings AS (
    SELECT delivery_id, courier_id FROM fct_deliveries UNION SELECT delivery_id, courier_id FROM ${parse_deliveries}
),
links AS MATERIALIZED (
    SELECT DISTINCT a.courier_id, b.courier_id AS partner
    FROM holdings a JOIN holdings b ON a.delivery_id = b.delivery_id AND a.courier_id <> b.courier_id
),
reached(courier_id, origin) AS (
    SELECT courier_id, courier_id FROM links GROUP BY courier_id HAVING courier_id < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (courier_id) WHERE partner > origin
),
members AS (SELECT courier_id, min(origin) AS group_id FROM reached GROUP BY courier_id)
SELECT courier_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links l WHERE l.courier_id = m.courier_id) AS partners
FROM members m
