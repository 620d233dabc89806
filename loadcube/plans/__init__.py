"""End-to-end jobs that compose operators and sinks to minimize data movement."""
