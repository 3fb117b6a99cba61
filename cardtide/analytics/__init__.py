"""Market analytics, implemented as DataFrame-to-DataFrame transformations."""

# Key columns of a graded price series: one series per card and grade.
GRADE_SERIES = ("tcgplayer_id", "grade")

# The weekly lookback is eight days so that a weekly capture delayed by one day is still included.
WEEK_LOOKBACK_DAYS = 8
MONTH_LOOKBACK_DAYS = 30
