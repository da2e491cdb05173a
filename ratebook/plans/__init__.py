"""Jobs that create and maintain warehouse tables. Each is safe to rerun after a failure."""
