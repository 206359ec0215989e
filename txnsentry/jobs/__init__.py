"""End-to-end jobs, each exposed as a CLI command."""
