"""Data sources and sinks: landing files, warehouse tables, the star schema and the run log."""
