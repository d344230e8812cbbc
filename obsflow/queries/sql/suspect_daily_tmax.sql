SELECT * FROM suspect_days
