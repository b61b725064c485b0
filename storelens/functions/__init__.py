"""Column expressions. Nothing here reads, shuffles or writes data."""
