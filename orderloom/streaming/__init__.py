"""Structured Streaming jobs that load order lines and update reports as files arrive.

Late data is never dropped, so there are no watermarks and state grows with the number of keys.
State is therefore kept on disk in RocksDB, where each trigger looks up only the incoming keys.
Each micro-batch is committed to a store together with its batch id, which gives every job
exactly-once semantics across restarts.
"""
