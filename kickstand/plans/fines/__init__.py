"""The daily fine report, its published outputs, and fine analytics."""
