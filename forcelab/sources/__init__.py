"""Readers for the sheet tables, workbooks and design files."""
