"""Structured Streaming jobs: the feed views, their result topics, and the
cumulative keyed views folded from those topics."""
