SELECT * FROM contradicted_days
