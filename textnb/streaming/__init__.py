"""Structured Streaming jobs over arriving messages, judgements and corpus files."""
