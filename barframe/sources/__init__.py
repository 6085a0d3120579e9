"""Readers and writers for input tables, CSV downloads and the tables that jobs maintain."""
