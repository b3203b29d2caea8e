"""End-to-end jobs. Each takes a session and the root folder of the landed tables."""
