"""Readers for landed tables and message topics."""
