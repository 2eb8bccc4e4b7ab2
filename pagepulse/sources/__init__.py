"""Readers of the landed feed, the message topic and the stored tables."""
