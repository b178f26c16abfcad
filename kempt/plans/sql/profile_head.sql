SELECT row_id, name, main_category, sub_category, image, link, ratings, no_of_ratings, discount_price, actual_price FROM product_listings ORDER BY row_id LIMIT 5
