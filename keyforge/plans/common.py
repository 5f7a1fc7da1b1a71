"""Helpers shared by the job modules."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from keyforge.sources.keyed_table import create_namespace

# Catalog namespace where the jobs keep the keyed tables they write.
JOB_NAMESPACE = "keyforge_jobs"
# Side outputs of one job written at the same time.
MAX_CONCURRENT_WRITES = 4


def job_table_name(spark: SparkSession, label: str, namespace: str = JOB_NAMESPACE) -> str:
    """A new, unused table name for one run of a job that writes a keyed table."""
    create_namespace(spark, namespace)
    return f"{namespace}.{label}_{uuid.uuid4().hex[:12]}"


def save_outputs(spark: SparkSession, label: str, outputs: dict[str, DataFrame]) -> dict[str, str]:
    """Write each side output of a job run as its own Parquet table; return output -> table name.

    A job that produces several reports computes its shared input once
    (a keyed table it wrote, or a materialised intermediate) and writes every
    report from it; the caller gets the main result back as a DataFrame.
    """
    names = {output: job_table_name(spark, f"{label}_{output}") for output in outputs}
    # The writes are independent Spark jobs; submitting them together lets the
    # scheduler run their tasks side by side instead of one job at a time.
    with ThreadPoolExecutor(max_workers=max(1, min(MAX_CONCURRENT_WRITES, len(outputs)))) as pool:
        futures = [
            pool.submit(df.write.format("parquet").saveAsTable, names[output]) for output, df in outputs.items()
        ]
        for future in futures:
            future.result()
    return names
