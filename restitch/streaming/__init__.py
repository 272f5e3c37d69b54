"""Structured Streaming jobs for incoming restores, exports and broker messages.

These jobs do not use watermarks: events from a recovering feed can arrive hours or days late and must not be
dropped. Results are independent of arrival order and batch boundaries. Each job stores its checkpoint alongside
its results, so it can be stopped and restarted at any time without data loss or duplicates.
"""
