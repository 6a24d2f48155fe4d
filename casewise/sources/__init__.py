"""Readers of the exports: declared schemas, the load rule, raw lines."""
