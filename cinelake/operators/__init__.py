"""DataFrame operators of the film model: cleaning, ratings, model tables,
quality checks, analyses and approximate statistics."""
