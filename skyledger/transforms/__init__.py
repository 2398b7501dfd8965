"""Transformations from API responses to stored rows, shared by the batch and streaming jobs."""
