"""Structured Streaming jobs that read landing directories, and replay of recorded feeds through them."""
