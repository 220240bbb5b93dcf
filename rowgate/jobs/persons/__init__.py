"""Person tables built from events, and the relationships between their records."""
