"""DataFrame -> DataFrame operators of the trip job: cleaning, marts, analytics, checks."""
