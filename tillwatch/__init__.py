"""Payment fraud scoring, retraining and reconciliation on Apache Spark."""
