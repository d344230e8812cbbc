SELECT total FROM verdict
