"""Readers for landing-zone tables, uploaded text and JSON, real files on disk, and result sinks."""
