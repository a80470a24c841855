"""Dashboard metrics, alert exports and alert trends."""
