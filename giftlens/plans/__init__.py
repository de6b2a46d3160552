"""Jobs over a folder of CRM exports.

Each job takes a SparkSession and the folder holding ``donors``,
``donations``, ``campaigns`` and ``donor_updates`` as Parquet, reads what it
needs with the declared schemas and returns the operator's DataFrame (or, for
jobs whose purpose is to store tables, writes them and returns a summary).
"""

import datetime as dt

# Reporting date of the query forms: the close of the reporting year.
REPORT_DATE = dt.date(2026, 12, 31)
# Date of the latest load window; gifts dated after it are future-dated.
LOAD_DATE = dt.date(2027, 1, 7)
# Year compared with the one before it in giving-change reports.
REPORT_YEAR = 2026
# Date of the latest monthly Gift Aid claim.
LAST_CLAIM = dt.date(2027, 1, 1)
