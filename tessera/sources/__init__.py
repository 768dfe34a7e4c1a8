"""Readers and writers for CSV exports, NDJSON bulk files, JSON logs and topics."""
