"""Rating files, rating statistics and rating prediction models."""
