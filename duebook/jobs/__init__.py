"""Load jobs that update stored tables. Each step commits atomically and is safe to rerun."""
