SELECT page_id, record_no,
       (SELECT coalesce(max(id), 0) FROM raw_couriers)
           + row_number() OVER (ORDER BY run_ts, fetch_id, page_offset, record_no) AS id,
       object_value, run_ts AS update_ts,
       if(json_type(doc, '_id') = 'VARCHAR', doc ->> '_id', NULL) AS courier_id
FROM ${feed_records}
WHERE feed_name = 'couriers'
