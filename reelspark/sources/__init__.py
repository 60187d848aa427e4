"""Data sources and sinks: text files, the table store and external systems."""
