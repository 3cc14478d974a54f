"""Structured Streaming jobs: the sale-line load, daily profit kept current, daily deliveries of lines."""

from starmart.streaming.deliveries import run_delivery_stream, store_deliveries

__all__ = [
     "run_delivery_stream", "store_deliveries",
]
