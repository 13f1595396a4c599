"""Models trained on the event log, with their evaluation metrics."""
