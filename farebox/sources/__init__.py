"""Readers of the raw inputs: the landing log, the trip feeds, zones and run requests."""
