"""Data sources and sinks: table definitions, landed responses and their decoders, and the table store."""
