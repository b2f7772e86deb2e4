"""Structured Streaming runs that keep the bronze and silver tables current."""
