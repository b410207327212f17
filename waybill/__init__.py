"""Waybill: a food-delivery data warehouse on Spark, from paginated feeds to courier payouts and restaurant settlements."""

__version__ = "0.1.0"
