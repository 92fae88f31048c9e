"""Streaming jobs that incrementally update tables as new files arrive.

Rows can arrive months late and start times can be mistyped as future dates, so any watermark would
drop data. No watermark is set: state is kept off-heap in RocksDB or in the stored tables. Results
do not depend on batch boundaries, row order or restarts.
"""
