"""Batch processing of write requests, equivalent to processing them sequentially in `seq` order."""
