"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Records can arrive weeks late and must still be included, so no job sets a watermark. State that grows
with order volume is kept in the stored tables rather than executor memory, and each micro-batch writes
only the affected keys. Results are independent of arrival order, batch sizes and restarts.

Each ``start_*`` function returns the running query. The functions taking ``(spark, data_dir)`` process all
available data and return the stored table; call them again with the same ``output_dir`` to process new data.
"""
