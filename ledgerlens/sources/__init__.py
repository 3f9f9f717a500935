"""Readers for ledger entries, bank entries and findings, and writers for results."""
