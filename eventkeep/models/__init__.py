"""Statistical models trained on the event log and the audit log."""
