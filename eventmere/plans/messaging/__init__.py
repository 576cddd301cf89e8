"""Audits of the contents and delivery history of topics and work queues."""
