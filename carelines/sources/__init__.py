"""Input table readers and storage for job output tables."""
