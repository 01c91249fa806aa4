SELECT * FROM clean_feed
