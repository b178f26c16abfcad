"""Readers of CSV exports and table files, and writers of cleaned tables and reports."""
