"""Structured Streaming jobs. Late data is never dropped, and every job can be resumed from its checkpoint."""
