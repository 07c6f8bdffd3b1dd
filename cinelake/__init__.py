"""cinelake: a film catalogue and ratings model built on Spark DataFrames.

Two independent sources (a film catalogue and a film ratings site) are read,
normalised, joined and checked into six model tables, on which ranking, tag
and profiling analyses run. See the README for a tour.
"""

__version__ = "0.1.0"
