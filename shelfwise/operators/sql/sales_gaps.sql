sold AS (SELECT DISTINCT store_id, CAST(sale_date AS DATE) AS day FROM fact_sales WHERE sale_date IS NOT NULL),
span AS (SELECT min(day) AS s, max(day) AS e FROM sold WHERE day IN (SELECT calendar_date FROM dim_date)),
opened AS (
  SELECT d.store_id, CASE WHEN d.store_open_date IS NOT NULL THEN greatest(d.store_open_date, span.s)
                          ELSE (SELECT min(day) FROM sold x WHERE x.store_id = d.store_id AND x.day BETWEEN span.s AND span.e) END AS o, span.e
  FROM dim_store d CROSS JOIN span),
every AS (SELECT store_id, CAST(unnest(generate_series(o, e, INTERVAL 1 DAY)) AS DATE) AS day FROM opened WHERE o <= e),
silent AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS run
           FROM every WHERE (store_id, day) NOT IN (SELECT store_id, day FROM sold WHERE store_id IS NOT NULL))
SELECT store_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days,
       count(*) FILTER (day NOT IN (SELECT day FROM sold)) AS chain_closed_days
FROM silent GROUP BY store_id, run
