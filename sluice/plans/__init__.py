"""End-to-end jobs. Each ``(spark, tables_dir)`` function reads the object
tables, exported result pages or landing files from ``tables_dir`` and
returns a DataFrame; jobs that write files put them under a fresh folder
below the session's shared checkpoint folder unless a root is given."""

from datetime import datetime, timezone

# The moment the packaged daily reports are computed for. Jobs take their
# own ``as_of``; this is the default of the ready-made report functions.
REPORT_AS_OF = datetime(2024, 6, 19, 12, 0, 0, tzinfo=timezone.utc)
