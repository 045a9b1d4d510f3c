"""Streaming jobs that incrementally update persisted tables as source files arrive.

Filings can arrive years late and must still be included, so no job uses a watermark or drops late
data. Streaming state could therefore never expire, so the jobs store it in the persisted tables.
Results are independent of arrival order, batch boundaries and restarts.
"""
