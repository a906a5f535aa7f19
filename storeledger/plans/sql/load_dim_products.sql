SELECT * EXCLUDE (unnamed_0) FROM dim_products
