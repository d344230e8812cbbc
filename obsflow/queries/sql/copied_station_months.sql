SELECT * FROM copied_months
