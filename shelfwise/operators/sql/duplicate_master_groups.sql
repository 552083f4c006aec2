named AS (
  SELECT *, trim(regexp_replace(strip_accents(lower(name)), '\s+', ' ', 'g')) AS plain
  FROM (SELECT 'store' AS kind, store_id AS id, store_name AS name FROM dim_store
        UNION ALL SELECT 'product', product_id, product_name FROM dim_product)),
linked AS (
  SELECT a.kind, a.id, b.id AS other FROM named a JOIN named b ON a.kind = b.kind AND a.plain <> '' AND b.plain <> ''
   AND levenshtein(a.plain, b.plain) <= 1
   AND regexp_replace(a.plain, '[^0-9]', '', 'g') = regexp_replace(b.plain, '[^0-9]', '', 'g')),
grouped AS (
  SELECT kind, id, min(other) AS group_id
  FROM (WITH RECURSIVE reached AS (SELECT kind, id, other FROM linked
          UNION SELECT r.kind, r.id, l.other FROM reached r JOIN linked l ON l.kind = r.kind AND l.id = r.other)
        SELECT * FROM reached) GROUP BY kind, id)
SELECT * FROM (SELECT g.kind, g.id, n.name, g.group_id, count(*) OVER (PARTITION BY g.kind, g.group_id) AS group_size
               FROM grouped g JOIN named n ON n.kind = g.kind AND n.id = g.id) WHERE group_size > 1
