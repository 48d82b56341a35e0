"""End-to-end batch jobs that store tables and models, and the full refresh
that runs them all in order."""
