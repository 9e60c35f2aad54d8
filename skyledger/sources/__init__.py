"""Data sources and sinks: raw feeds, stored tables and the warehouse."""
