"""Streaming jobs that update tables as files arrive between the daily runs.

No watermarks are set, because an unsubscribe must be processed no matter how late it arrives.
"""
