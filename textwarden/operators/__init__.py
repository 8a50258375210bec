"""DataFrame operators shared across jobs. All handle heavily skewed keys."""
