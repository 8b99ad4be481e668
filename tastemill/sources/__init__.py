"""Input readers and storage for results and intermediate tables."""
