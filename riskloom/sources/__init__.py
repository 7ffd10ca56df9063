"""Readers for raw extracts and writers for the intermediate tables shared between jobs."""
