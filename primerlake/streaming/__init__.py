"""Structured Streaming jobs: the event consumer and incremental table updates.

Each job takes a streaming DataFrame, so it works with files, Kafka or any other source. None sets
a watermark, because late-arriving results must always be counted.
"""
