"""Feature store: feature view definitions, point-in-time training sets and online serving."""
