a AS (SELECT (SELECT count(DISTINCT store_id) FROM conformed_stores) AS s,
             (SELECT count(DISTINCT product_id) FROM conformed_products) AS p,
             (SELECT count(*) FROM (SELECT DISTINCT store_id, product_id FROM conformed_inventory
                                    WHERE store_id IS NOT NULL AND product_id IS NOT NULL)) AS av)
SELECT s AS store_count, p AS product_count, s * p AS expected_positions, av AS available_positions,
       s * p - av AS missing_positions FROM a
