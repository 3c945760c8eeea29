"""Structured Streaming jobs that update tables incrementally as files arrive.

Retries can delay a document by days, and a late document may supersede one already counted, so no
job uses a watermark or drops late data. Once all input is processed, each job's output matches its
batch equivalent, regardless of arrival order, micro-batch boundaries and restarts.
"""
