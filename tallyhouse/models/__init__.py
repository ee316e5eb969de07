"""Statistical models of ratings, tips and order volume."""
