"""Customer loyalty scores for payment cards, computed with Spark from card, transaction and merchant data."""

__version__ = "0.1.0"
