daily AS (
  SELECT f.date_key, f.sale_date, sum(f.sales_amount) AS rev,
         bool_or(f.sale_date BETWEEN w.cur_start AND w.cur_end) AS is_cur,
         bool_or(f.sale_date BETWEEN w.prev_start AND w.prev_end) AS is_prev
  FROM fact_sales f CROSS JOIN report w
  WHERE f.sale_date BETWEEN w.prev_start AND w.cur_end
  GROUP BY f.date_key, f.sale_date)
SELECT d.day_name, d.day_of_week_number,
       avg(CASE WHEN is_cur THEN CAST(rev AS DOUBLE) END) AS avg_current,
       avg(CASE WHEN is_prev THEN CAST(rev AS DOUBLE) END) AS avg_previous
FROM daily JOIN dim_date d ON daily.date_key = d.date_key
GROUP BY d.day_name, d.day_of_week_number
HAVING avg(CASE WHEN is_cur THEN CAST(rev AS DOUBLE) END) IS NOT NULL
    OR avg(CASE WHEN is_prev THEN CAST(rev AS DOUBLE) END) IS NOT NULL
