"""Readers and writers: raw feeds, CSV exports, JSON payloads and stored tables."""
