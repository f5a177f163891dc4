"""Jobs that update a published warehouse. Each is idempotent and ends with a single commit."""
