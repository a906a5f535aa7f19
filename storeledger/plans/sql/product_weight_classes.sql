SELECT unnamed_0, product_code, weight, weight_class FROM dim_products
