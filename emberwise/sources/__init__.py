"""Readers and writers for raw tables, report files and case requests."""
