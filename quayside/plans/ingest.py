"""End-to-end ingestion: chunk CSV uploads, publish events, land chunks in the raw zone and load the bronze table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from quayside.plans.landing import LINE_BY_LINE
from quayside.plans.upload import NO_LIMITS, UploadLimits, UploadResult, upload_chunks
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse
from quayside.streaming.landing import ChunkLoadJob, ChunkRoute

# Events are timestamped with their upload's arrival time, so these columns sort chunks in upload order.
UPLOAD_ORDER = ("published_at", "upload_id", "chunk_id")


def ingest_uploads(
    requests: DataFrame,
    lines: DataFrame,
    pipeline: ChunkRoute,
    warehouse: Warehouse,
    table: Table,
    checkpoint: str,
    *,
    base_url: str,
    loaded_at: datetime | None = None,
    limits: UploadLimits = NO_LIMITS,
) -> UploadResult:
    """Chunk the uploads, publish their events, land every chunk, and load the trip records into the table.

    Every stage is idempotent, so a run that fails at any point can be retried.
    """
    result = upload_chunks(
        requests, lines, pipeline.store, pipeline.topic, base_url, limits
    )
    ChunkLoadJob(
        pipeline, warehouse, table, checkpoint, loaded_at, LINE_BY_LINE, UPLOAD_ORDER
    ).run()
    return result
