"""Models fitted to events and purchases."""
