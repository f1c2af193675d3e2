"""Approximate statistics, sampling, graph analysis and models for postings and deals."""
