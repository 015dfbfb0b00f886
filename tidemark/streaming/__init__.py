"""Streaming jobs that incrementally update tables as raw feed files arrive.

Late data is always accepted, so there is no watermark and state is stored in keyed tables. Every
merge keeps the latest record per key, so the result does not depend on arrival order or batch
boundaries, and replaying a batch after a restart is idempotent.
"""
