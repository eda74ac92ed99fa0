"""Batch jobs that read and write directories. Each is idempotent and safe to rerun after an interruption."""
