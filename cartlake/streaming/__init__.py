"""Structured Streaming jobs that update the lake's tables and KPIs as files arrive.

Every job checkpoints to the lake and restarts without losing or duplicating rows. None sets a watermark,
because duplicates and late data may arrive at any time, so state grows with the number of distinct rows
seen. Run them on the RocksDB state store, as ``cartlake.session.build_session`` does.
"""
