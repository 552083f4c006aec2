span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi, (SELECT n FROM params) AS n,
                (SELECT CASE WHEN n = 1 THEN 7 ELSE n END FROM params) AS gap
         FROM fact_sales WHERE sale_date IS NOT NULL),
rd AS (SELECT CAST(r AS DATE) AS report_date, n, gap
       FROM span, generate_series(CAST(date_trunc('week', lo + to_days(2 * n + 7)) AS DATE) + INTERVAL 6 DAY,
                                  CAST(hi AS TIMESTAMP), INTERVAL 7 DAY) AS t(r)),
ps AS (SELECT rd.report_date, d.store_id,
              coalesce(sum(CASE WHEN f.sale_date BETWEEN rd.report_date - to_days(rd.n - 1) AND rd.report_date THEN f.sales_amount END), 0) AS rc,
              coalesce(sum(CASE WHEN f.sale_date BETWEEN rd.report_date - to_days(rd.gap + rd.n - 1) AND rd.report_date - to_days(rd.gap) THEN f.sales_amount END), 0) AS rp,
              coalesce(sum(CASE WHEN f.sale_date BETWEEN rd.report_date - to_days(rd.n - 1) AND rd.report_date THEN f.gross_profit END), 0) AS pc,
              coalesce(sum(CASE WHEN f.sale_date BETWEEN rd.report_date - to_days(rd.gap + rd.n - 1) AND rd.report_date - to_days(rd.gap) THEN f.gross_profit END), 0) AS pp
       FROM rd CROSS JOIN dim_store d
       LEFT JOIN fact_sales f ON f.store_id = d.store_id
                             AND f.sale_date BETWEEN rd.report_date - to_days(rd.gap + rd.n - 1) AND rd.report_date
       GROUP BY rd.report_date, d.store_id),
fl AS (SELECT *, ((rp > 0 AND (rc - rp) * 10 <= -rp) OR (rp < 0 AND (rc - rp) * 10 >= -rp)
   OR (rc <> 0 AND rp <> 0 AND ((rc * rp > 0 AND 50 * (pc * rp - pp * rc) <= -(rc * rp))
                                OR (rc * rp < 0 AND 50 * (pc * rp - pp * rc) >= -(rc * rp))))
   OR (rc <> 0 AND rp = 0 AND ((rc > 0 AND 50 * pc <= -rc) OR (rc < 0 AND 50 * pc >= -rc)))
   OR (rc = 0 AND rp <> 0 AND ((rp > 0 AND -50 * pp <= -rp) OR (rp < 0 AND -50 * pp >= -rp)))) AS flag FROM ps)
SELECT report_date, count(*) FILTER (WHERE flag) AS stores_requiring_attention,
       CAST(coalesce(sum(rp) FILTER (WHERE flag), 0) AS DECIMAL(28,2)) AS flagged_revenue_previous
FROM fl GROUP BY report_date
