"""Load, search and aggregate film, release and cast data."""
