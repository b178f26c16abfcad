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
SELECT 'ratings' AS "Column", count(ratings) AS count, avg(ratings) AS mean, stddev_samp(ratings) AS std, min(ratings) AS min, quantile_cont(ratings, 0.25) AS p25, quantile_cont(ratings, 0.5) AS p50, quantile_cont(ratings, 0.75) AS p75, max(ratings) AS max FROM clean
UNION ALL
SELECT 'no_of_ratings' AS "Column", count(no_of_ratings) AS count, avg(no_of_ratings) AS mean, stddev_samp(no_of_ratings) AS std, min(no_of_ratings) AS min, quantile_cont(no_of_ratings, 0.25) AS p25, quantile_cont(no_of_ratings, 0.5) AS p50, quantile_cont(no_of_ratings, 0.75) AS p75, max(no_of_ratings) AS max FROM clean
UNION ALL
SELECT 'discount_price' AS "Column", count(discount_price) AS count, avg(discount_price) AS mean, stddev_samp(discount_price) AS std, min(discount_price) AS min, quantile_cont(discount_price, 0.25) AS p25, quantile_cont(discount_price, 0.5) AS p50, quantile_cont(discount_price, 0.75) AS p75, max(discount_price) AS max FROM clean
UNION ALL
SELECT 'actual_price' AS "Column", count(actual_price) AS count, avg(actual_price) AS mean, stddev_samp(actual_price) AS std, min(actual_price) AS min, quantile_cont(actual_price, 0.25) AS p25, quantile_cont(actual_price, 0.5) AS p50, quantile_cont(actual_price, 0.75) AS p75, max(actual_price) AS max FROM clean
UNION ALL
SELECT 'discount_percentage' AS "Column", count(discount_percentage) AS count, avg(discount_percentage) AS mean, stddev_samp(discount_percentage) AS std, min(discount_percentage) AS min, quantile_cont(discount_percentage, 0.25) AS p25, quantile_cont(discount_percentage, 0.5) AS p50, quantile_cont(discount_percentage, 0.75) AS p75, max(discount_percentage) AS max FROM clean
UNION ALL
SELECT 'potential_revenue' AS "Column", count(potential_revenue) AS count, avg(potential_revenue) AS mean, stddev_samp(potential_revenue) AS std, min(potential_revenue) AS min, quantile_cont(potential_revenue, 0.25) AS p25, quantile_cont(potential_revenue, 0.5) AS p50, quantile_cont(potential_revenue, 0.75) AS p75, max(potential_revenue) AS max FROM clean
UNION ALL
SELECT 'potential_loss_from_discount' AS "Column", count(potential_loss_from_discount) AS count, avg(potential_loss_from_discount) AS mean, stddev_samp(potential_loss_from_discount) AS std, min(potential_loss_from_discount) AS min, quantile_cont(potential_loss_from_discount, 0.25) AS p25, quantile_cont(potential_loss_from_discount, 0.5) AS p50, quantile_cont(potential_loss_from_discount, 0.75) AS p75, max(potential_loss_from_discount) AS max FROM clean
