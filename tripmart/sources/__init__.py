"""Readers and writers: raw tables, the landing zone, zip archives, CSV lines, publication."""
