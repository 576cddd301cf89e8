"""Tables updated incrementally from the event feed. Late events are never dropped."""
