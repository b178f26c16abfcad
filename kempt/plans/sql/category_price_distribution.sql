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
),
vals AS (
  SELECT sub_category, CAST(actual_price AS DOUBLE) AS x FROM clean WHERE actual_price IS NOT NULL AND sub_category IS NOT NULL
),
bounds AS (
  SELECT sub_category, min(x) AS mn, max(x) AS mx FROM vals GROUP BY sub_category
),
widened AS (
  SELECT sub_category, 
    CASE WHEN mn = mx THEN mn - (CASE WHEN mn <> 0 THEN abs(mn) * 0.001 ELSE 0.001 END) ELSE mn END AS lo,
    CASE WHEN mn = mx THEN mx + (CASE WHEN mx <> 0 THEN abs(mx) * 0.001 ELSE 0.001 END) ELSE mx END AS hi,
    mn = mx AS same
  FROM bounds
),
edges AS (
  SELECT sub_category, [
    CASE WHEN same THEN lo ELSE lo - (hi - lo) * 0.001 END,
    1 * ((hi - lo) / 5.0) + lo, 2 * ((hi - lo) / 5.0) + lo, 3 * ((hi - lo) / 5.0) + lo, 4 * ((hi - lo) / 5.0) + lo,
    hi] AS e
  FROM widened
),
prec AS (
  SELECT sub_category, e, coalesce(list_min(list_filter(range(3, 20), lambda p: len(list_distinct(list_transform(e, lambda x: (CASE WHEN x = 0 OR isinf(x) OR isnan(x) THEN x ELSE round_even(x * pow(10, (CASE WHEN trunc(x) = 0 THEN -CAST(floor(log10(abs(x - trunc(x)))) AS INTEGER) - 1 + p ELSE p END)), 0) / pow(10, (CASE WHEN trunc(x) = 0 THEN -CAST(floor(log10(abs(x - trunc(x)))) AS INTEGER) - 1 + p ELSE p END)) END)))) = 6)), 3) AS p
  FROM edges
),
bins AS (
  SELECT sub_category, CAST(i AS INTEGER) AS bin, e[i] AS lower, e[i + 1] AS upper,
    '(' || CAST((CASE WHEN e[i] = 0 OR isinf(e[i]) OR isnan(e[i]) THEN e[i] ELSE round_even(e[i] * pow(10, (CASE WHEN trunc(e[i]) = 0 THEN -CAST(floor(log10(abs(e[i] - trunc(e[i])))) AS INTEGER) - 1 + p ELSE p END)), 0) / pow(10, (CASE WHEN trunc(e[i]) = 0 THEN -CAST(floor(log10(abs(e[i] - trunc(e[i])))) AS INTEGER) - 1 + p ELSE p END)) END) AS VARCHAR) || ', ' || CAST((CASE WHEN e[i + 1] = 0 OR isinf(e[i + 1]) OR isnan(e[i + 1]) THEN e[i + 1] ELSE round_even(e[i + 1] * pow(10, (CASE WHEN trunc(e[i + 1]) = 0 THEN -CAST(floor(log10(abs(e[i + 1] - trunc(e[i + 1])))) AS INTEGER) - 1 + p ELSE p END)), 0) / pow(10, (CASE WHEN trunc(e[i + 1]) = 0 THEN -CAST(floor(log10(abs(e[i + 1] - trunc(e[i + 1])))) AS INTEGER) - 1 + p ELSE p END)) END) AS VARCHAR) || ']' AS Price_Range
  FROM prec, range(1, 6) r(i)
),
counted AS (
  SELECT v.sub_category, 1 + CAST(v.x > e.e[2] AS INTEGER) + CAST(v.x > e.e[3] AS INTEGER) + CAST(v.x > e.e[4] AS INTEGER) + CAST(v.x > e.e[5] AS INTEGER) AS bin,
    count(*) AS n
  FROM vals v JOIN edges e ON v.sub_category = e.sub_category
  GROUP BY ALL
)
SELECT b.sub_category, b.bin, b.lower, b.upper, b.Price_Range, CAST(coalesce(c.n, 0) AS BIGINT) AS Count
FROM bins b LEFT JOIN counted c ON c.sub_category = b.sub_category AND c.bin = b.bin
