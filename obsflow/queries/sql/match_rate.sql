SELECT total, matched, match_pct FROM verdict
