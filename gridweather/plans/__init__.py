"""End-to-end batch jobs. Each is idempotent and safe to rerun after a failure."""
