SELECT year, abs_diff FROM comparison
