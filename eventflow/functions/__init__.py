"""Functions of eventflow."""
