a AS (SELECT count(*) AS row_count, count(*) FILTER (WHERE store_id IS NULL) AS null_id,
             count(store_id) - count(DISTINCT store_id) AS dup_id,
             count(*) FILTER (WHERE store_name IS NULL OR length(trim(store_name, ' ')) = 0) AS no_name,
             count(*) FILTER (WHERE store_open_date IS NULL) AS no_date FROM conformed_stores)
SELECT 'row_count' AS "check", row_count AS observed, true AS blocking, row_count > 0 AS passed FROM a
UNION ALL SELECT 'null_store_id', null_id, true, null_id = 0 FROM a
UNION ALL SELECT 'duplicate_store_id', dup_id, true, dup_id = 0 FROM a
UNION ALL SELECT 'missing_store_name', no_name, true, no_name = 0 FROM a
UNION ALL SELECT 'unparsed_open_date', no_date, true, no_date = 0 FROM a
