"""Football team analytics on Spark: derive features and playing styles from provider data."""

__version__ = "0.1.0"
