"""Data sources and sinks: tables, files, the object store and web hosts."""
