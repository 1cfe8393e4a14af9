"""Web server access logs: cleaning, export and traffic reports."""
