"""Work queues with at-least-once delivery, retries and dead-lettering."""
