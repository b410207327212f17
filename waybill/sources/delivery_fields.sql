-- The typed fields of the delivery in the column doc of "payloads", which the enclosing statement defines.
WITH forms AS (
    SELECT '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?' AS time_form, '[+-]?\d+(\.\d+)?' AS number_form
),
typed AS (
    SELECT payloads.*,
        if(json_type(doc, 'delivery_id') = 'VARCHAR', doc ->> 'delivery_id', NULL) AS delivery_id,
        if(json_type(doc, 'courier_id') = 'VARCHAR', doc ->> 'courier_id', NULL) AS courier_id,
        if(json_type(doc, 'order_id') = 'VARCHAR', doc ->> 'order_id', NULL) AS order_id,
        if(json_type(doc, 'address') = 'VARCHAR', doc ->> 'address', NULL) AS address,
        if((doc ->> 'order_ts') ~ time_form, try_cast(doc ->> 'order_ts' AS TIMESTAMP), NULL) AS order_ts,
        if((doc ->> 'delivery_ts') ~ time_form, try_cast(doc ->> 'delivery_ts' AS TIMESTAMP), NULL) AS delivery_ts,
        if(json_type(doc, 'rate') <> 'VARCHAR' OR (doc ->> 'rate') ~ number_form,
           try_cast(doc ->> 'rate' AS DOUBLE), NULL) AS rate_as_sent,
        if(json_type(doc, 'sum') <> 'VARCHAR' OR (doc ->> 'sum') ~ number_form,
           try_cast(doc ->> 'sum' AS DECIMAL(19, 5)), NULL) AS order_sum,
        if(json_type(doc, 'tip_sum') <> 'VARCHAR' OR (doc ->> 'tip_sum') ~ number_form,
           try_cast(doc ->> 'tip_sum' AS DECIMAL(19, 5)), NULL) AS tip_sum,
        if(rate_as_sent > 0.5, try_cast(round_even(rate_as_sent, 0) AS INTEGER), NULL) AS rate
    FROM payloads, forms
)
SELECT *, delivery_id IS NOT NULL AND courier_id IS NOT NULL AND order_id IS NOT NULL AND order_ts IS NOT NULL
          AND delivery_ts IS NOT NULL AND rate IS NOT NULL AND order_sum IS NOT NULL AND tip_sum IS NOT NULL AS is_valid
FROM typed
