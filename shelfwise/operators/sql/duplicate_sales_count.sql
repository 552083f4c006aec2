SELECT (SELECT count(*) FROM conformed_sales) AS delivered_rows,
       (SELECT count(DISTINCT sale_id) FROM conformed_sales) AS distinct_sale_ids,
       (SELECT count(*) FROM conformed_sales WHERE sale_id IS NULL) AS null_id_rows,
       (SELECT count(*) FROM conformed_sales) - (SELECT count(*) FROM silver_sales) AS duplicates_removed
