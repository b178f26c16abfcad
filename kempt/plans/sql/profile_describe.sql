WITH cells AS (
  SELECT 'name' AS col, name AS value, row_id FROM product_listings
  UNION ALL SELECT 'main_category' AS col, main_category AS value, row_id FROM product_listings
  UNION ALL SELECT 'sub_category' AS col, sub_category AS value, row_id FROM product_listings
  UNION ALL SELECT 'image' AS col, image AS value, row_id FROM product_listings
  UNION ALL SELECT 'link' AS col, link AS value, row_id FROM product_listings
  UNION ALL SELECT 'ratings' AS col, ratings AS value, row_id FROM product_listings
  UNION ALL SELECT 'no_of_ratings' AS col, no_of_ratings AS value, row_id FROM product_listings
  UNION ALL SELECT 'discount_price' AS col, discount_price AS value, row_id FROM product_listings
  UNION ALL SELECT 'actual_price' AS col, actual_price AS value, row_id FROM product_listings
),
per_value AS (
  SELECT col, value, count(*) AS k, min(row_id) AS first_row FROM cells WHERE value IS NOT NULL GROUP BY col, value
),
per_col AS (
  SELECT col, sum(k) AS cnt, count(*) AS uniq, max(k) AS freq,
    arg_min(value, [-k, first_row]) AS top
  FROM per_value GROUP BY col
),
names AS (SELECT * FROM (VALUES ('name'), ('main_category'), ('sub_category'), ('image'), ('link'), ('ratings'), ('no_of_ratings'), ('discount_price'), ('actual_price')) t(col))
SELECT n.col AS "column", CAST(coalesce(p.cnt, 0) AS BIGINT) AS count, CAST(coalesce(p.uniq, 0) AS BIGINT) AS "unique", p.top, CAST(p.freq AS BIGINT) AS freq
FROM names n LEFT JOIN per_col p ON n.col = p.col
