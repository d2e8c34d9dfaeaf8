"""Structured Streaming jobs: landing files to bronze, bronze to silver, and streaming gold."""
