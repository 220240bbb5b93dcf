"""Sources and sinks: tables, JSON Lines folders and message brokers."""
