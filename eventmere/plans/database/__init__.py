"""Load, upsert, export and reconcile the signups and purchases tables."""
