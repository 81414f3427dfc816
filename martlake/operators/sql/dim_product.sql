-- over: retail_layers
SELECT product_id, product_name, categories, category, sub_category, brand, unit_price, last_updated FROM silver_products
