"""Structured Streaming jobs over topic and keyed-stream traffic.

Every job takes a streaming DataFrame of messages (from Kafka, Kinesis or,
offline, a folder of message files), decodes it with the same envelope
operators as the batch reports, and writes to a checkpointed sink, so a
restart resumes where the last committed micro-batch ended.
"""
