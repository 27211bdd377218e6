"""End-to-end jobs that turn a log of requests into the next tables and outcome rows."""
