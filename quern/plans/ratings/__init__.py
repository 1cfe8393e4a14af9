"""Movie ratings: block file ingestion, activity reports and recommendations."""
