"""Content-based film recommendations using description similarity."""
