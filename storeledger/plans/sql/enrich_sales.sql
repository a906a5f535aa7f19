SELECT date_uuid, datetime, user_uuid, user_country_code, card_number, card_provider, store_code,
       store_type, store_country_code, product_code, product_price, weight_class, product_quantity, revenue
FROM enriched
