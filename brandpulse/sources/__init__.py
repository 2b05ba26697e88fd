"""Readers and writers for tables, workbook files and reports."""
