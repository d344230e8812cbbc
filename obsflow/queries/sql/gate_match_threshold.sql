SELECT total, matched, match_pct, passed, message FROM verdict
