"""Demand forecasting and replenishment planning on Apache Spark."""

from shelfcast.settings import FEEDS, FeedLayout, ForecastSettings, Policy

__all__ = ["FEEDS", "FeedLayout", "ForecastSettings", "Policy"]
