"""Structured Streaming maintenance of the warehouse and the dashboard figures."""
