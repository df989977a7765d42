"""Output sinks: keyed tables that can be safely rewritten, and document directories."""
