"""admitflow: daily admissions-funnel analytics for course cohorts, on Spark.

Every operator is a DataFrame-to-DataFrame function that handles all cohorts at
once; nothing loops over cohorts on the driver.
"""

from admitflow.config import ReportConfig
from admitflow.sources.tables import AdmissionsTables

__all__ = ["AdmissionsTables", "ReportConfig"]
