SELECT count(*) FILTER (WHERE Stock_On_Hand = 0) AS zero_stock_rows,
       count(*) FILTER (WHERE Stock_On_Hand < 0) AS negative_stock_rows,
       count(*) FILTER (WHERE Stock_On_Hand IS NULL) AS invalid_stock_rows,
       CAST(sum(Stock_On_Hand) AS BIGINT) AS total_stock
FROM bronze_inventory
