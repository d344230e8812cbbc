SELECT matched FROM verdict
