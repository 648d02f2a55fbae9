"""Inputs and outputs: declared table schemas, export-file parsing and stores."""
