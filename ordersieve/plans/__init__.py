"""Utilities for sizing, caching, running, measuring and comparing query plans."""
