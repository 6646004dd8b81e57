"""The clock of a replay run over stored tables.

Jobs that stamp a processing time or look back from "today" take the time as
a parameter. Runs over the stored desk tables replay a closed period, so they
use the fixed moments below instead of the wall clock, which keeps every
rerun's output identical.
"""

from datetime import date, datetime, timezone

# Last trading day held in the stored daily bars and trade feed.
AS_OF_DATE = date(2025, 9, 12)

# Processing time stamped on alerts and loads in a replay run: midnight UTC
# after the last trading day, when all deliveries of the period have arrived.
PROCESSING_TIME = datetime(2025, 9, 13, 0, 0, 0, tzinfo=timezone.utc)
