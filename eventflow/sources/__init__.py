"""Sources of eventflow."""
