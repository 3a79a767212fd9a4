"""visitlake: outpatient visit analytics on Spark.

Turns a clinic's source tables (visits, persons, insurance schemes, diagnoses,
charges, drugs, dental and general procedures) into the monitoring export, one
text row per visit, and runs the checks, reviews and service statistics built
around it. Every job is a lazy DataFrame plan; see ``visitlake.jobs`` for the
ready-to-run jobs over a data folder.
"""

from visitlake.params import MONITORING_RUN, RunParams
from visitlake.sources.tables import Sources

__all__ = ["MONITORING_RUN", "RunParams", "Sources"]
__version__ = "0.1.0"
