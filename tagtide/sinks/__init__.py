"""Output sinks for tables, text archives and the console."""
