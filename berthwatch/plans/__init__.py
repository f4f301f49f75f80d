"""End-to-end jobs: full refreshes, incremental cycles and dashboard reads."""
