"""Readers for the landed feeds, JSON payloads, CSV text and files."""
