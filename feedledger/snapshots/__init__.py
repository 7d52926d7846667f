"""Response validation, record change tracking and schema drift detection for polled JSON endpoints."""
