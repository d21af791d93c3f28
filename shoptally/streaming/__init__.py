"""Structured Streaming jobs.

Every job reads a topic as a stream (``sources.topic.topic_source``), decodes
it with the same operators as the batch jobs, and writes through checkpointed
sinks.  Sinks are idempotent per micro-batch: a batch replayed after a failure
rewrites the folders of its own batch id and nothing else, so a restart from
the checkpoint neither loses nor repeats output.
"""
