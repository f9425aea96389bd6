"""Readers and writers for input tables, report files, queue messages, exports and the store."""
