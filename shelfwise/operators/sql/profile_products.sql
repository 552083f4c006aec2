m AS (SELECT CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(10,2)) END AS c,
             CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(p AS DECIMAL(10,2)) END AS p
      FROM (SELECT replace(replace(regexp_replace(Product_Cost, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '$', ''), ',', '') AS c,
                   replace(replace(regexp_replace(Product_Price, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '$', ''), ',', '') AS p
            FROM bronze_products))
SELECT count(*) FILTER (WHERE c IS NULL) AS invalid_cost, count(*) FILTER (WHERE p IS NULL) AS invalid_price,
       min(c) AS min_cost, max(c) AS max_cost, min(p) AS min_price, max(p) AS max_price,
       count(*) FILTER (WHERE p < c) AS price_below_cost
FROM m
