"""Market data models and reports, implemented as DataFrame transformations that write no output.

Windows are partitioned by ticker, but run only on *bars*: rows deduplicated to one per ticker and day.
A window partition is therefore bounded by the number of calendar days, regardless of the raw row count.
"""
