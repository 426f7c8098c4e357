"""Idempotent batch jobs that compose operators and write tables under an output folder."""
