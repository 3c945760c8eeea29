"""Readers and writers. Schemas are always explicit, and paths may be on any Hadoop file system."""
