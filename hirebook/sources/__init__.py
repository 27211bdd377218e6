"""Readers and writers: typed table scans, request decoding, uploads and JSON export."""
