SELECT * FROM clean_metadata
