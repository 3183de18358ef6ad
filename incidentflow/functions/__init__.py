"""Column-level building blocks: parsers, renderers and zone conversions."""
