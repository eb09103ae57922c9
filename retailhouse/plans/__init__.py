"""The warehouse storage layer and the load pipelines built on it."""
