"""Multi-step jobs that read and write warehouse tables."""
