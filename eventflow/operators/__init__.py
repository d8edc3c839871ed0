"""Operators of eventflow."""
