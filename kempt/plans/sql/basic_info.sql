WITH parsed AS (
  SELECT row_id, name, main_category, sub_category, image, link,
    (CASE WHEN regexp_matches(ratings, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(ratings, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS ratings,
    (CASE WHEN regexp_matches(replace(no_of_ratings, ',', ''), '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(replace(no_of_ratings, ',', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS no_of_ratings,
    (CASE WHEN regexp_matches(actual_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)') THEN regexp_replace(regexp_extract(actual_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)', 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END) AS type_currency,
    (CASE WHEN regexp_matches(actual_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)') THEN (CASE WHEN regexp_matches(replace(regexp_extract(actual_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)', 2), ',', ''), '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(replace(regexp_extract(actual_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)', 2), ',', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) END) AS actual_amt,
    (CASE WHEN regexp_matches(discount_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)') THEN (CASE WHEN regexp_matches(replace(regexp_extract(discount_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)', 2), ',', ''), '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(replace(regexp_extract(discount_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)', 2), ',', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) END) AS discount_amt
  FROM product_listings
),
filled AS (
  SELECT row_id, name, main_category, sub_category, image, link, ratings, no_of_ratings,
    coalesce(discount_amt, actual_amt) AS discount_price,
    coalesce(actual_amt, discount_amt) AS actual_price,
    type_currency
  FROM parsed
  WHERE actual_amt IS NOT NULL OR discount_amt IS NOT NULL
),
measured AS (
  SELECT *,
    CASE WHEN actual_price = 0 AND discount_price = 0 THEN 0.0
         WHEN actual_price = 0 THEN NULL
         ELSE round_even((actual_price - discount_price) / actual_price * 100 * 100, 0) / 100 END AS discount_percentage,
    discount_price * no_of_ratings AS potential_revenue,
    (actual_price - discount_price) * no_of_ratings AS potential_loss_from_discount
  FROM filled
),
clean AS (
  SELECT row_id, name, main_category, sub_category, image, link, ratings, no_of_ratings, discount_price, actual_price, type_currency, discount_percentage, potential_revenue, potential_loss_from_discount
  FROM measured
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY row_id) = 1
)
SELECT Metric, Value FROM (
  SELECT 1 AS k, 'Total Rows' AS Metric, CAST(count(*) AS DOUBLE) AS Value FROM clean
  UNION ALL SELECT 2, 'Total Columns', 13.0
  UNION ALL SELECT 3, 'Missing Values', CAST(count(*) - count(name) + count(*) - count(main_category) + count(*) - count(sub_category) + count(*) - count(image) + count(*) - count(link) + count(*) - count(ratings) + count(*) - count(no_of_ratings) + count(*) - count(discount_price) + count(*) - count(actual_price) + count(*) - count(type_currency) + count(*) - count(discount_percentage) + count(*) - count(potential_revenue) + count(*) - count(potential_loss_from_discount) AS DOUBLE) FROM clean
  UNION ALL SELECT 4, 'Duplicate Rows', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, main_category, sub_category, image, link, ratings, no_of_ratings, discount_price, actual_price, type_currency, discount_percentage, potential_revenue, potential_loss_from_discount FROM clean)) AS DOUBLE) FROM clean
  UNION ALL SELECT 5, 'Memory Usage (KB)', round_even(count(*) * 13 * 8 / 1024.0, 2) FROM clean
) ORDER BY k
