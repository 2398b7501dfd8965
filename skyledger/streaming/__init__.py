"""Structured Streaming jobs. None uses a watermark, because rows can arrive months late."""
