SELECT * FROM dim_store_details
