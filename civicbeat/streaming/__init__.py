"""Incremental jobs over the landing read as a stream or in ordered batches.

Every job keeps its progress and state below one state folder on shared
storage.  Each applied batch is committed as a numbered version: the data is
written first, then a small commit marker.  A restart reads the last marker,
skips what it covers and redoes the rest, so nothing is lost and nothing is
applied twice.
"""
