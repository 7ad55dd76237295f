"""DataFrame transformations on the long-format price table ``(symbol, date, price)``.

``keys`` always names the columns that identify a series. A series has one row per date, so its length is bounded by
its date range regardless of the raw source's row count. This keeps per-series window partitions safely bounded.
"""
