"""Default delivery and retention policies for topics and queues."""

LIVE_GROUP = "analytics-group"
REPLAY_SUFFIX = "-replay"
TOPIC_RETENTION_SECONDS = 7 * 86_400

MAX_RECEIVES = 3
DEAD_LETTER_RETENTION_SECONDS = 86_400
