"""Data marts computed from the detail layer: turnover, balances, positions and deals.

All functions take typed rows, so they work on both the raw layer and loaded tables.
"""
