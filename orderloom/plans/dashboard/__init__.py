"""Dashboard datasets, all derived from the shared measures."""
