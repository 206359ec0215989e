"""Readers for transaction data and writers for result tables and files."""
