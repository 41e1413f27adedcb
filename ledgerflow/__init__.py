"""ledgerflow: Spark jobs for the event streams of a trading and wallet platform.

The library archives wallet and on-chain messages, routes gas alerts, keeps the
current state of trading strategies, and sums profit over sliding windows.
Every transform is a DataFrame -> DataFrame function, so the same code runs in
batch over a landed topic table and in Structured Streaming over a live one.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
