"""Structured Streaming jobs. Each takes its paths as arguments and resumes from its checkpoint (`progress`)."""
