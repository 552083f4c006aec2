SELECT store_id, store_name, store_city, store_location, store_open_date, ingested_at, source_file
FROM conformed_stores
