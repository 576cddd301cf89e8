"""Topics: ordered logs of records that any number of consumer groups can read and replay."""
