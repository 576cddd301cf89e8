"""Data lake jobs for the raw, processed and curated zones, and for storage maintenance."""
