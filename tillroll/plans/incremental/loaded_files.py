"""Track which order files have been ingested into a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.balance import join_lookup
from tillroll.sinks.store import Store
from tillroll.workspace import materialize


def claim_new_files(store: Store, table: str, records: DataFrame) -> DataFrame:
    """Return the records from files not yet loaded into ``table``, regardless of their dates.

    This also marks those files as loaded, so call it in the same release that applies the records.
    """
    log_table = f"{table}_files"
    files = records.select("source_file").distinct()
    new_files = materialize(
        files.join(store.read(log_table), "source_file", "left_anti")
        if log_table in store
        else files
    )
    min_file, max_file = new_files.agg(
        F.min("source_file"), F.max("source_file")
    ).first()
    if min_file is None:
        return records.limit(0)
    store.append(log_table, new_files)
    return join_lookup(
        records.filter(F.col("source_file").between(min_file, max_file)),
        new_files,
        "source_file",
        "left_semi",
    )
