"""Collect file scan metrics from a query's executed plan."""

from __future__ import annotations

import time
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from mostrador.session import checkpoint


class ScanMetrics(NamedTuple):
    """Elapsed time, files read after partition pruning, and rows read after row group and page skipping."""

    seconds: float
    files_read: int
    rows_read: int


def checkpoint_with_scan_metrics(df: DataFrame) -> tuple[DataFrame, ScanMetrics]:
    """Checkpoint ``df`` and return it with its scan metrics. Task retries may inflate the number of rows read."""
    query_df = df.select("*")
    start_time = time.perf_counter()
    result_df = checkpoint(query_df)
    elapsed_seconds = time.perf_counter() - start_time
    scan_metrics = {
        scan.id(): scan.metrics()
        for scan in _find_file_scans(query_df._jdf.queryExecution().executedPlan())
    }.values()
    files_read, rows_read = (
        sum(metrics.apply(name).value() for metrics in scan_metrics)
        for name in ("numFiles", "numOutputRows")
    )
    return result_df, ScanMetrics(elapsed_seconds, files_read, rows_read)


def _find_file_scans(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield all file scan nodes in ``plan``.

    Adaptive plans, query stages and reused nodes appear as leaves, and each has a different accessor for its subplan.
    """
    for nodes in (plan.collectLeaves(), plan.subqueriesAll()):
        for node in map(nodes.apply, range(nodes.size())):
            node_type = node.getClass().getSimpleName()
            if node_type == "FileSourceScanExec":
                yield node
            elif node_type == "AdaptiveSparkPlanExec":
                yield from _find_file_scans(node.executedPlan())
            elif node_type.endswith("QueryStageExec"):
                yield from _find_file_scans(node.plan())
            elif node_type.startswith(("Reused", "Subquery")):
                yield from _find_file_scans(node.child())
