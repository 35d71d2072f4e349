"""Structured Streaming jobs that keep warehouse outputs current as documents arrive.

Every job reads file streams, processes each micro-batch in ``foreachBatch``
and keeps its own durable state in tables below a root folder on shared
storage, so a restart from the stream checkpoint replays a batch without
losing or double-counting rows:

* ``net_sales``   -- net sales rows, recomputed per bucket of entries a batch touches.
* ``daily_sales`` -- daily invoiced quantity and amount per currency, as per-batch deltas.
* ``rates``       -- the calendar's rates, upserted in file-line order.
"""

from starmart.streaming.daily_sales import read_daily_sales, start_daily_sales
from starmart.streaming.rates import read_streamed_calendar, start_rate_upsert

__all__ = [ "start_daily_sales", "read_daily_sales",
           "start_rate_upsert", "read_streamed_calendar"]
