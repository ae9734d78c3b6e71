"""Audience analytics on Spark: ad-log enrichment, funnel reports, business
districts and identity-linked user profiles, as DataFrame jobs."""

__version__ = "0.1.0"
