"""Sketch- and sample-based estimates of metrics too costly to compute exactly on large graphs."""
