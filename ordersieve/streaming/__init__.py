"""Streaming jobs that incrementally update stored tables. They use no watermarks, so late rows are never dropped."""
