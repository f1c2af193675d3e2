"""Readers for delivered files and raw tables."""
