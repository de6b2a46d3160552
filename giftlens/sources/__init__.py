"""Readers for the CRM exports and loaders that conform them into clean tables."""
