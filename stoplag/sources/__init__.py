"""Readers, writers and wire formats for feeds, topics and the stop registry."""
