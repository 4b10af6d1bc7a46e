"""Readers and writers for the event log, the city file and the stored tables."""
