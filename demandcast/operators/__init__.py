"""DataFrame → DataFrame operators of the demand jobs."""
