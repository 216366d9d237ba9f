"""Structured Streaming jobs that update results incrementally as files arrive.

Each ``start_...`` function takes a streaming DataFrame and an output directory and returns a
:class:`~tillroll.streaming.runner.LiveTable`. When restarted on the same directory, it resumes from
its checkpoint. Functions that take ``(spark, data_dir)`` process all available data in a table and
return the result; given an ``interval``, they keep running instead.

No stream uses a watermark, because sales must count however late they arrive, and one wrong clock
would make all other sales appear late. State is therefore retained for every key: in RocksDB when
a batch needs only its own keys, otherwise in a saved table.
"""
