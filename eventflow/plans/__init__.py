"""Plans of eventflow."""
