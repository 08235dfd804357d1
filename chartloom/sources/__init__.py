"""Readers for the raw layer: chart lines and files, catalogue, fan-site and
API documents, object listings, and staged CSV files."""
