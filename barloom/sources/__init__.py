"""Data sources and sinks: declared inputs, raw downloads, seeds and persisted tables."""
