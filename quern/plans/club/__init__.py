"""Sports club jobs: warehouse loading and reports on facilities, members and bookings."""
