"""Plan-versus-actual reconciliation of daily revenue and attendance on Apache Spark."""

__version__ = "0.1.0"
