WITH parsed AS (
  SELECT row_id, name, main_category, sub_category, image, link,
    (CASE WHEN regexp_matches(ratings, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(ratings, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS ratings,
    (CASE WHEN regexp_matches(replace(no_of_ratings, ',', ''), '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(replace(no_of_ratings, ',', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS no_of_ratings,
    (CASE WHEN regexp_matches(actual_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)') THEN regexp_replace(regexp_extract(actual_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)', 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END) AS type_currency,
    (CASE WHEN regexp_matches(actual_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)') THEN (CASE WHEN regexp_matches(replace(regexp_extract(actual_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)', 2), ',', ''), '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(replace(regexp_extract(actual_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)', 2), ',', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) END) AS actual_amt,
    (CASE WHEN regexp_matches(discount_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)') THEN (CASE WHEN regexp_matches(replace(regexp_extract(discount_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)', 2), ',', ''), '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(replace(regexp_extract(discount_price, '^([^\p{Nd}]+)([\p{Nd}.,]+)', 2), ',', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) END) AS discount_amt
  FROM product_listings
)
SELECT row_id, ratings FROM parsed
