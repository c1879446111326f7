"""Streaming jobs that incrementally update stored results as new input arrives.

Official data is corrected years after the fact, so these streams set no watermark: late rows are
never dropped, and results do not depend on batch order or size.
"""
