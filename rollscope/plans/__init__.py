"""The analyses, each a function of the raw tables and the parameters."""
