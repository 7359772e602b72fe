"""Structured Streaming jobs over the live trade feed."""

from factorfold.streaming.bars import (
    BarJob,
    PrintsDropped,
    final_bars,
    finish,
    on_time_prints,
    read_table_stream,
    read_trade_stream,
    start_bar_stream,
    streaming_bars_5min,
    windowed_bars,
)
from factorfold.streaming.books import book_gains, collect_prices, live_book_values
from factorfold.streaming.reactions import signal_reactions, stream_reactions

__all__ = [
    "BarJob",
    "PrintsDropped",
    "book_gains",
    "collect_prices",
    "final_bars",
    "finish",
    "live_book_values",
    "on_time_prints",
    "read_table_stream",
    "read_trade_stream",
    "signal_reactions",
    "start_bar_stream",
    "stream_reactions",
    "streaming_bars_5min",
    "windowed_bars",
]
