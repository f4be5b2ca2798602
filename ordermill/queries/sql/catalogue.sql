SELECT product_id, category, created_at, ean, price, rating, title, vendor FROM products
