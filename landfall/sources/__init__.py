"""Data sources and sinks: landing folders, exports and stored tables."""
