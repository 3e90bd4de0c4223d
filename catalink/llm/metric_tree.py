"""Exact search for the vectors of greatest inner product through a paged metric tree (M-tree).

Inner products are no metric. Giving every stored vector one more component, which brings all of
them to the length of the longest, turns the greatest inner product into the smallest Euclidean
distance, and the triangle inequality holds again.

The tree has three levels. A root of at most ``CELLS`` routing vectors, chosen from a bounded
sample, deals all vectors into cells. Each cell is split into pages of at most ``PAGE`` vectors; a
page has a routing vector, a covering radius and its distance to the root's routing vector. Each
vector has its distance to its page's routing vector. A search visits the pages of each query in the
order of their smallest possible distance and stops when no page can hold a better vector; stored
distances rule out pages and vectors before their own distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.words import mix
from catalink.session import ensure_checkpoint_dir, work_dir

#: Most vectors in a page.
PAGE = 512
#: Most routing vectors in the root, and the number of sampled vectors that they are chosen from.
CELLS, SAMPLE = 256, 4096
#: About as many vectors of one cell are split into pages together.
SPLIT_ROWS = 16_384
#: About as many queries are answered in one pass over the pages; they are sent to all workers.
QUERIES = 4096
#: Greatest squared length whose sums a double still holds exactly.
LONGEST = float(1 << 52)

_PAGES = "cell int, router binary, to_parent double, radius double, ids binary, vectors binary, to_router binary"


@dataclass
class Space:
    """What all distances need: number of components, greatest squared length, stored number type."""

    size: int
    longest: float
    kind: str

    @property
    def slack(self) -> float:
        """Allowance for rounding when distances are compared."""
        return 1e-6 * max(self.longest, 1.0) ** 0.5

    def matrix(self, lists: pa.Array) -> np.ndarray:
        """Vectors as rows; shorter ones end in zeros."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        found = np.zeros((len(lists), self.size), self.kind)
        found[np.arange(self.size) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        return found

    def unpack(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, self.kind).reshape(-1, self.size).astype(float)

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances between stored vectors: each has a last component that fills it up."""
        fill = [np.sqrt(np.maximum(self.longest - np.einsum("ij,ij->i", x, x), 0)) for x in (a, b)]
        return np.sqrt(np.maximum(2 * (self.longest - a @ b.T - np.outer(*fill)), 0))

    def from_scores(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distances from queries, whose last component is zero, by their inner products."""
        own = np.einsum("ij,ij->i", queries, queries)
        return np.sqrt(np.maximum(own.reshape(-1, *[1] * (scores.ndim - 1)) + self.longest - 2 * scores, 0))


@dataclass
class Tree:
    """A built tree: its pages, the root's routing vectors and a sample of (ids, vectors)."""

    pages: DataFrame
    space: Space
    root: np.ndarray
    sample: tuple[np.ndarray, np.ndarray]


def _spread(space: Space, sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` vectors of the sample, each as far as possible from those chosen before."""
    chosen, nearest = [0], space.between(sample, sample[:1])[:, 0]
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, space.between(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def _halves(space: Space, vectors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Split rows between two distant vectors until each part fits in a page."""
    if len(rows) <= PAGE:
        yield rows
        return
    first = space.between(vectors[rows], vectors[rows[:1]])[:, 0].argmax()
    near = space.between(vectors[rows], vectors[rows[first]][None])[:, 0]
    gain = near - space.between(vectors[rows], vectors[rows[near.argmax()]][None])[:, 0]
    order = rows[np.argsort(gain, kind="stable")]
    yield from _halves(space, vectors, order[: len(rows) // 2])
    yield from _halves(space, vectors, order[len(rows) // 2 :])


def build_tree(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> Tree:
    """Index every row of ``vectors`` that has an id and a vector of whole numbers.

    Vectors may differ in length; missing components count as zero. Repeated rows are kept, each as
    a vector of its own. Raises ``ValueError`` if a squared length exceeds 2**52, where inner
    products would no longer be exact.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).dropna()
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    total, size, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(length)).first()
    if (longest or 0) > LONGEST:
        raise ValueError("vectors are too long for exact inner products")
    space = Space(size or 0, longest or 0.0, "<i2" if (longest or 0) < 1 << 30 else "<i4")
    rows = rows.withColumn("vector", F.col("vector").cast("array<int>"))
    taken = rows.where(F.pmod(F.xxhash64("id"), F.lit(total // SAMPLE + 1)) == 0).limit(2 * SAMPLE).toArrow()
    taken = taken if len(taken) else rows.limit(1).toArrow()
    sample = taken.column("id").to_numpy(), space.matrix(taken.column("vector")).astype(float)
    root = _spread(space, sample[1], min(CELLS, total // SPLIT_ROWS * 4 + 1)) if total else sample[1]

    def nearest(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found = space.matrix(b.column(1))
        return space.between(found.astype(float), root).argmin(1), found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(nearest(b)[0], pa.int32())], ["cell"])

    sizes = {r["cell"]: r["count"] for r in rows.mapInArrow(count, "cell int").groupBy("cell").count().collect()}
    slices = np.array([sizes.get(c, 0) // SPLIT_ROWS + 1 for c in range(max(len(root), 1))])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cell, found = nearest(b)
            part = mix(b.column(0).to_numpy().astype(np.uint64)) % slices[cell].astype(np.uint64)
            packed = pa.array([v.tobytes() for v in found], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), pa.array(part.astype(np.int32)), b.column(0), packed], ["cell", "part", "id", "vector"])

    def split(table: pa.Table) -> pa.Table:
        cell, ids = table.column("cell")[0].as_py(), table.column("id").to_numpy()
        stored = np.frombuffer(b"".join(table.column("vector").to_pylist()), space.kind).reshape(len(ids), space.size)
        found, pages = stored.astype(float), []
        for page in _halves(space, found, np.arange(len(ids))):
            middle = page[space.between(found[page], found[page].mean(0, keepdims=True))[:, 0].argmin()]
            away = space.between(found[page], found[middle][None])[:, 0]
            up = float(space.between(found[middle][None], root[cell][None])[0, 0])
            pages.append((cell, stored[middle].tobytes(), up, float(away.max()), ids[page].tobytes(), stored[page].tobytes(), away.tobytes()))
        return pa.table([pa.array(c) for c in zip(*pages, strict=True)], names=_NAMES).cast(_SCHEMA)

    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, total // (4 * SPLIT_ROWS) + 1)
    dealt = rows.mapInArrow(deal, "cell int, part int, id bigint, vector binary").repartition(parts, "cell", "part")
    return Tree(dealt.groupBy("cell", "part").applyInArrow(split, _PAGES).checkpoint(), space, root, sample)


_NAMES = [c.split()[0] for c in _PAGES.split(", ")]
_SCHEMA = pa.schema(list(zip(_NAMES, [pa.int32(), pa.binary(), pa.float64(), pa.float64(), pa.binary(), pa.binary(), pa.binary()], strict=True)))


class _Search:
    """The best vectors found so far for each query of a block."""

    def __init__(self, space: Space, root: np.ndarray, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.space, self.ids, self.queries, self.least, self.k = space, ids, queries, least, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.to_root = space.from_scores(queries, queries @ root.T)
        self.reach = np.full(len(ids), np.inf)
        self._tighten(np.arange(len(ids)))

    def _tighten(self, rows: np.ndarray) -> None:
        worst = np.maximum(self.scores[rows, -1], self.least[rows])
        known = np.isfinite(worst)
        self.reach[rows[known]] = self.space.from_scores(self.queries[rows[known]], worst[known]) + self.space.slack

    def visit(self, b: pa.RecordBatch) -> None:
        """Search pages, for each query from the one that may hold the nearest vector onwards."""
        cell, up, radius = (b.column(c).to_numpy() for c in (0, 2, 3))
        may = np.abs(self.to_root[:, cell] - up) - radius <= self.reach[:, None]
        rows, pages = np.flatnonzero(may.any(1)), np.flatnonzero(may.any(0))
        if not len(rows):
            return
        routers = self.space.unpack(b"".join(b.column(1).take(pa.array(pages)).to_pylist()))
        away = self.space.from_scores(self.queries[rows], self.queries[rows] @ routers.T)
        bound = np.where(may[np.ix_(rows, pages)], away - radius[pages], np.inf)
        order = np.argsort(bound, axis=1, kind="stable")
        opened = {}
        for nth in order.T:
            each = np.arange(len(rows))
            active = np.flatnonzero((bound[each, nth] <= self.reach[rows]) & np.isfinite(bound[each, nth]))
            if not len(active):
                return
            active = active[np.argsort(nth[active], kind="stable")]
            for group in np.split(active, np.flatnonzero(np.diff(nth[active])) + 1):
                page = nth[group[0]]
                if page not in opened:
                    at = int(pages[page])
                    opened[page] = np.frombuffer(b.column(4)[at].as_py(), np.int64), self.space.unpack(b.column(5)[at].as_py()), np.frombuffer(b.column(6)[at].as_py())
                self._compare(rows[group], away[group, page], *opened[page])

    def _compare(self, rows: np.ndarray, away: np.ndarray, ids: np.ndarray, vectors: np.ndarray, to_router: np.ndarray) -> None:
        near = (np.abs(away[:, None] - to_router) <= self.reach[rows, None]).any(0)
        ids = ids[near]
        scores = self.queries[rows] @ vectors[near].T
        least, last = np.maximum(self.scores[rows, -1], self.least[rows])[:, None], self.found[rows, -1][:, None]
        tied = (scores == least) & ((ids < last) | (self.scores[rows, -1][:, None] < least))
        hit, which = np.nonzero(((scores > least) | tied) & (ids != self.ids[rows, None]))
        if len(hit):
            self._keep(rows[hit], scores[hit, which], ids[which])

    def _keep(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        changed = np.unique(rows)
        rows = np.concatenate([np.repeat(changed, self.k), rows])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        ids = np.concatenate([self.found[changed].ravel(), ids])
        order = np.lexsort((ids, -scores, rows))
        place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        order, place = order[place < self.k], place[place < self.k]
        self.scores[rows[order], place], self.found[rows[order], place] = scores[order], ids[order]
        self._tighten(changed)


def _sure_scores(tree: Tree, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """A score that each query's ``k`` best vectors reach at least: the k-th in the sample."""
    if len(tree.sample[0]) <= k:
        return np.full(len(ids), -np.inf)
    scores = np.where(tree.sample[0] == ids[:, None], -np.inf, queries @ tree.sample[1].T)
    return np.partition(scores, -k, axis=1)[:, -k]


def search_tree(tree: Tree, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` indexed vectors of greatest inner product with each query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Equal scores go to the smaller id.
    Vectors with the query's own id are left out. Fewer vectors than ``k`` give fewer rows. Queries
    without an id or vector have none; a repeated query is answered once for each of its rows.
    """
    spark, space = queries.sparkSession, tree.space
    rows = queries.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<int>").alias("vector")).dropna().checkpoint()
    blocks = rows.count() // QUERIES + 1
    folder = work_dir(spark, "nearest")
    for n in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == n).toArrow()
        ids, wanted = block.column("id").to_numpy(), space.matrix(block.column("vector")).astype(float)
        shared = spark.sparkContext.broadcast((ids, wanted, _sure_scores(tree, ids, wanted, k), tree.root))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, wanted, least, root = shared.value
            state = _Search(space, root, ids, wanted, least, k)
            for b in batches:
                state.visit(b)
            row, nth = np.nonzero(np.isfinite(state.scores))
            columns = [row, ids[row], state.found[row, nth], state.scores[row, nth].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "query_id", "vec_id", "score"])

        found = tree.pages.mapInArrow(search, "row bigint, query_id bigint, vec_id bigint, score bigint")
        best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/block={n}")
        shared.destroy()
    return spark.read.parquet(folder).drop("block")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Index all vectors and search them for those rows that ``is_query`` holds for."""
    return search_tree(build_tree(vectors, id_col, vector_col), vectors.where(is_query), k, id_col, vector_col)
