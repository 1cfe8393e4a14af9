"""Funded development projects, each described by one nested JSON document."""
