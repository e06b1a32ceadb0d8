"""Job output sinks: restart-safe tables, the result store and the outbox."""
