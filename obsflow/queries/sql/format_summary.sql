SELECT summary FROM verdict
