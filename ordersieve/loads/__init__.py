"""Resumable, idempotent batch loads that keep stored tables up to date."""
