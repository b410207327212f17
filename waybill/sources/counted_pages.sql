-- Every response, with its number of records if it is good, whether it counts, and where its fetch ends.
WITH arrays AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS elements
    FROM feed_pages
),
sized AS (
    SELECT *, if(len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements), len(elements), NULL)
        AS records
    FROM arrays
),
counted AS (
    SELECT *, coalesce(page_id = min(page_id) FILTER (records IS NOT NULL)
        OVER (PARTITION BY feed_name, fetch_id, page_offset), false) AS is_counted
    FROM sized
)
SELECT *,
       min(page_offset) FILTER (is_counted AND records = 0) OVER one_fetch AS end_offset,
       arg_min(run_ts, page_offset) FILTER (is_counted AND records = 0) OVER one_fetch AS end_run_ts
FROM counted
WINDOW one_fetch AS (PARTITION BY feed_name, fetch_id)
