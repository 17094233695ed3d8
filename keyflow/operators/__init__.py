"""Keyed-record operators over batch and streaming DataFrames."""
