"""Streaming of eventflow."""
