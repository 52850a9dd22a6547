"""Readers and writers: raw staging tables, staging CSV files, tables, views and CSV exports."""
