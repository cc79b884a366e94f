"""End-to-end pipelines from a landing directory to a validated star schema, and their configuration."""
