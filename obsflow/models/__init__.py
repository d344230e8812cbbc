"""Statistical and machine learning models of the temperature record."""
