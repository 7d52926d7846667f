"""Load monitoring: reports on the audit log and on file arrivals."""
