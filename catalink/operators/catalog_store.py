"""A stored catalog that absorbs crawl batches in place.

Each merge commits the batch atomically as its own folder, and readers resolve the latest row per
id over what is committed (merge-on-read). A merge never rewrites stored files, so it is cheap for
a huge catalog, and a batch committed twice under the same id is ignored, so replays are harmless;
even a batch replayed under a new id changes nothing, because the latest row of a set is idempotent.

Batches belong to numbered generations. ``compact`` resolves the current generation and commits
the result, in one atomic folder rename, as the first batch of the next generation; readers read
only the newest generation, so read cost stays bounded however many batches were merged. Older
generations are left in place for their owner to expire. One writer at a time is assumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from catalink.operators.catalog import catalog_latest
from catalink.sources.store import BatchStore

_GENERATION = re.compile(r"g(\d+)-")


class CatalogTable:
    """Merge-on-read catalog: committed crawl batches, resolved to the latest row per id."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str = "id"):
        self.store = BatchStore(spark, path, schema)
        self.key = key

    def _batches_by_generation(self) -> dict[int, list[str]]:
        out: dict[int, list[str]] = {}
        for name in self.store.batches():
            m = _GENERATION.match(name)
            if m:
                out.setdefault(int(m.group(1)), []).append(name)
        return out

    def generation(self) -> int:
        """The newest generation (0 before any compaction)."""
        return max(self._batches_by_generation(), default=0)

    def merge(self, batch: DataFrame, batch_id: str | None = None) -> bool:
        """Commit a crawl batch; False when ``batch_id`` was committed before in this generation."""
        return self.store.commit(batch, f"g{self.generation():06d}-{batch_id or uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """The current catalog: one row per id, the latest over the newest generation's batches."""
        names = self._batches_by_generation().get(self.generation(), [])
        return catalog_latest(self.store.read(names), self.store.schema.fieldNames(), self.key)

    def compact(self) -> int:
        """Fold the current generation into one batch of the next; returns the new generation."""
        nxt = self.generation() + 1
        self.store.commit(self.read(), f"g{nxt:06d}-compacted")
        return nxt
