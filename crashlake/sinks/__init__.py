"""Writers: staging collections, the stored fact table and database exports."""
from crashlake.sinks.staging import BATCH_COLUMN, StagingCollection

__all__ = [
    "BATCH_COLUMN",
    "StagingCollection",
]
