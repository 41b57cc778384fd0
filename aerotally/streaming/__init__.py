"""Structured Streaming jobs that incrementally update tables and reports.

Records can arrive months late and must not be dropped, so no job uses a watermark. The state store
holds only data bounded by the size of the flight network; state that grows with flight volume or
time is kept in the output table. Every job can be stopped and restarted from its checkpoint.
"""
