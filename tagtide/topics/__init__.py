"""Message topics backed by Kafka or the file system. Jobs read the same rows from either."""
