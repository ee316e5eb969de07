"""A Spark data warehouse for courier settlements that builds a monthly payout ledger from paginated JSON."""

__version__ = "0.1.0"
