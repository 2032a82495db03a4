"""Readers and writers for raw tables, CSV and text files, stored tables and database views."""
