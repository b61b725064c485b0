"""DataFrame operators shared across jobs, each designed to handle severe key skew."""
