"""Fitted scoring components: scaling, anomaly detection and the refinement model."""
