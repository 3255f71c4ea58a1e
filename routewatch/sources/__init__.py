"""Declared schemas, readers and writers of the job tables."""
