"""End-to-end jobs: each reads a warehouse, runs operators and commits the result. All are safe to rerun."""
