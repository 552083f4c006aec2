SELECT count(*) AS row_count, count(DISTINCT sale_id) AS distinct_sale_ids,
       min(sale_date) AS min_sale_date, max(sale_date) AS max_sale_date,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS total_units
FROM silver_sales
