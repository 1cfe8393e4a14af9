"""Term weighting and cosine similarity for text documents."""
