"""Sinks of eventflow."""
