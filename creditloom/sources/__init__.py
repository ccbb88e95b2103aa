"""Readers that convert each raw input format to the standard transaction schema."""
