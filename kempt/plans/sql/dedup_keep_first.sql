SELECT row_id, name, main_category, sub_category, image, link, ratings, no_of_ratings, discount_price, actual_price
FROM product_listings
QUALIFY row_number() OVER (PARTITION BY name ORDER BY row_id) = 1
