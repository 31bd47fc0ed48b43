"""Data sources and sinks: declared schemas, files, databases and job output stores."""
