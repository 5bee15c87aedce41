"""Structured Streaming jobs that stage exports and keep the fact table and reports current."""
