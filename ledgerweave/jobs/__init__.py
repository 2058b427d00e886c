"""Batch jobs that read input paths and write to an output folder. Safe to rerun if interrupted."""
