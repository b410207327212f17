SELECT page_id, record_no, run_ts,
       if(json_type(doc, '_id') = 'VARCHAR', doc ->> '_id', NULL) AS restaurant_key,
       if(json_type(doc, 'name') = 'VARCHAR', doc ->> 'name', NULL) AS restaurant_name
FROM ${feed_records}
WHERE feed_name = 'restaurants'
