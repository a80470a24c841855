"""Review queues and reports for investigators and auditors."""
