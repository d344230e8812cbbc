SELECT total, total > 0 AS may_publish FROM verdict
