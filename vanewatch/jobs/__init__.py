"""Batch jobs. Each takes its input and output paths as arguments and is safe to rerun."""
