g AS (SELECT d.store_name, d.store_location, min(d.store_city) AS store_city,
             coalesce(sum(p.rc), 0) AS rc, coalesce(sum(p.rp), 0) AS rp, coalesce(sum(p.uc), 0) AS uc,
             coalesce(sum(p.up), 0) AS up, coalesce(sum(p.pc), 0) AS pc, coalesce(sum(p.pp), 0) AS pp
      FROM dim_store d LEFT JOIN period_by_store p ON p.store_id = d.store_id
      WHERE d.store_name IS NOT NULL AND d.store_location IS NOT NULL
      GROUP BY d.store_name, d.store_location)
SELECT store_name, store_location,
       CASE WHEN rp <> 0 THEN CAST(rc - rp AS DOUBLE) / CAST(rp AS DOUBLE) END AS revenue_change_pct,
       CASE WHEN rc <> 0 OR rp <> 0 THEN
         (coalesce(CASE WHEN rc <> 0 THEN CAST(pc AS DOUBLE) / CAST(rc AS DOUBLE) END, 0)
          - coalesce(CASE WHEN rp <> 0 THEN CAST(pp AS DOUBLE) / CAST(rp AS DOUBLE) END, 0)) * 100 END AS margin_change_pp,
       CAST(rc AS DECIMAL(28,2)) AS revenue_current,
       CASE WHEN rc <> 0 THEN CAST(pc AS DOUBLE) / CAST(rc AS DOUBLE) END AS margin_current,
       CASE WHEN up <> 0 THEN CAST(uc - up AS DOUBLE) / CAST(up AS DOUBLE) END AS units_change_pct,
       store_city
FROM g
