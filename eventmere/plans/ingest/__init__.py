"""Land, extract and inspect raw event files."""
