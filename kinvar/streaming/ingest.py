"""Ingesting manifest lines as a stream into a wide store.

Each micro-batch names pedigrees whose files are already there.  Its lines are kept beside the
store, and the store is revised to hold every line that has arrived so far (see
:mod:`kinvar.plans.revise`): new pedigrees are loaded, stored rows of others stay, and a late line
takes the precedence that its place in the manifest gives it.  After each batch the seven tables
equal a load of all lines so far.

A batch that is run again after a restart finds its lines in force and changes nothing.  Every
batch copies the stored rows of other pedigrees once, without a shuffle, so a trigger should
gather as many pedigrees as may wait.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinvar.plans.layouts import WIDE, load
from kinvar.plans.revise import revise
from kinvar.sources.lines import LineTables
from kinvar.sources.store import has_pointer, put_in_force

ARRIVED = "_arrived_lines"


def ingest_batch(spark: SparkSession, lines: LineTables, batch: DataFrame, store: str, batch_id: int) -> None:
    """Bring the wide tables of ``store`` up to date with one batch of manifest lines."""
    arrived = os.path.join(store, ARRIVED)
    batch.write.mode("overwrite").parquet(os.path.join(arrived, f"batch_id={batch_id}"))
    manifest = spark.read.schema(batch.schema).parquet(arrived)
    if has_pointer(spark, store):
        revise(spark, lines, store, manifest)
    else:
        load(spark, lines.with_manifest(manifest), store, WIDE)
        put_in_force(spark, store, store)


def start_ingest(lines: LineTables, manifest_stream: DataFrame, store: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the stream: each micro-batch of manifest lines is upserted into the tables of ``store``."""
    spark = lines.manifest.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, lines, batch, store, batch_id)

    writer = manifest_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
