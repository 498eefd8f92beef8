"""Text corpus preparation for language model training. Nothing else in starmart depends on it."""
