SELECT * FROM dim_date_times
