"""Assistant jobs: chat histories and traces, their evaluation, and batch question answering."""
