SELECT * FROM dim_card_details
