"""Readers and writers for the stored tables, the capture file and the bus."""
