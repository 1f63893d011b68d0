"""Readers and writers for the input tables and their cleaned views."""
