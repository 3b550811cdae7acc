"""Reading the raw feeds and reading and writing warehouse tables."""
