"""End-to-end jobs: query jobs over the sources, the batch build and refreshes."""
