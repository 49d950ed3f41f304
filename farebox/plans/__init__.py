"""Plans: compose operators over the raw tables, and the jobs that write tables."""
