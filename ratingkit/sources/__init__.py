"""Readers and writers: typed tables, delivery lines, archives and snapshots."""
