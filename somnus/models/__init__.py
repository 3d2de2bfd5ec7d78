"""MLlib models: the good-night classifier and the score regressor."""
