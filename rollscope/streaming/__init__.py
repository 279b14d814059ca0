"""Structured Streaming jobs over the raw tables read as file streams."""
