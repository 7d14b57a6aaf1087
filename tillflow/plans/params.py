"""Default parameters of the packaged jobs.

The ranges are open, so a job run with its defaults works over every row, however
far the tables reach. Times are Pacific wall-clock text; days are Pacific
calendar days.
"""

# Card-terminal reports: trans_date range.
GATEWAY_FROM = "1970-01-02 00:00:00"
GATEWAY_TO = "9999-12-30 00:00:00"

# Register reports: ordered_at / paid_at range.
POS_FROM = "1970-01-02 00:00:00"
POS_TO = "9999-12-30 00:00:00"

# The day the daily rollup jobs run "as of".
TODAY = "2025-07-20"
# First stored day read by the hybrid ranking.
HYBRID_FROM_DAY = "2024-01-01"
# Days recomputed by the rollup refresh: the last week before TODAY.
REFRESH_DAYS = [
    "2025-07-13", "2025-07-14", "2025-07-15", "2025-07-16", "2025-07-17", "2025-07-18", "2025-07-19",
]

TOP_K = 10

# The instant at which the home-page periods end.
NOW = "2025-07-20 12:00:00"
