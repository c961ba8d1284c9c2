"""Readers and writers for directory trees, binary recordings, partitioned tables and datasets."""
