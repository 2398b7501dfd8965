"""Batch jobs that read and write caller-supplied paths and are safe to rerun if interrupted."""
