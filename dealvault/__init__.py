"""A Data Vault warehouse on Spark for marketplace products, with rule-based grouping into deals."""

__version__ = "0.1.0"
