"""Streaming jobs. Each keeps its output tables identical to a batch run over all rows received so far."""
