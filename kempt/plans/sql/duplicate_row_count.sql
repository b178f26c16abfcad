SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, main_category, sub_category, image, link, ratings, no_of_ratings, discount_price, actual_price FROM product_listings)) AS BIGINT) AS duplicates
FROM product_listings
