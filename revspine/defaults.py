"""Default reporting dates and load settings.

Results never depend on the system clock: the same input and date always produce the same output.
"""

from datetime import date

# Date of the end-of-day extract of the raw tables.
AS_OF = date(2025, 6, 15)

# Last date covered by the change feeds.
FEEDS_AS_OF = date(2025, 9, 15)

# Number of incremental loads to split a change backlog into.
LOAD_COUNT = 3
