"""Approximate nearest-neighbor search over a persisted inverted-file (IVF) index of cells."""

import dataclasses
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsframe.scale.joins import split_by_keys
from newsframe.scale.scratch import materialize
from newsframe.schemas import ARTICLE_VECTORS, LONG, record
from newsframe.sources.table import Table
from newsframe.vectors.arrays import fingerprint
from newsframe.vectors.encoders import Encoder
from newsframe.vectors.nearest import find_nearest_in_cells
from newsframe.vectors.search import (
    SearchSpec,
    Searcher,
    day_number,
    select_entry_fields,
)
from newsframe.vectors.tree import (
    LEAF_ROWS,
    MOST_CHILDREN,
    NODES,
    CellTree,
    centroids_to_nodes,
    fit_tree_centroids,
)

# A probe count large enough to visit every cell, which makes the search exact.
ALL_CELLS = 2**31 - 1

ENTRIES_SCHEMA = StructType([*record(cell=LONG), *ARTICLE_VECTORS])


def default_probes(num_cells: int) -> int:
    """Return 16 probes for up to 128 cells, plus 8 for each doubling beyond that."""
    return 16 + 8 * math.ceil(math.log2(max(num_cells / 128, 1)))


@dataclasses.dataclass(frozen=True)
class VectorIndex:
    """The index at `location`: a table of entries, sorted by cell, and the `CellTree` over them.

    The cells are trained on the initial vectors. Later vectors are assigned to those cells without
    changing existing entries; once the index has grown many times over, rebuild it to get finer
    cells. Every write commits the tree last, and searches see only the entries counted in the
    committed tree.
    """

    spark: SparkSession
    location: str
    leaf_rows: int = LEAF_ROWS
    fan_out: int = MOST_CHILDREN

    @property
    def entries(self) -> Table:
        return Table(
            self.spark,
            f"{self.location}/entries",
            ENTRIES_SCHEMA,
            ("url",),
            sort_by=("cell",),
        )

    def exists(self) -> bool:
        return bool(self._nodes.commits())

    def open(self) -> tuple[CellTree, DataFrame]:
        """Return the stored tree and the snapshot of the entries as of the tree's commit."""
        nodes = self._nodes.snapshot()
        version = int(nodes.commits()[-1].label) if nodes.version else 0
        return (
            CellTree(nodes.read()),
            dataclasses.replace(self.entries, version=version).read(),
        )

    def add(self, collection: DataFrame) -> DataFrame:
        """Insert the collection's rows whose URL is not yet indexed, and return their entries."""
        if not self.entries.commits():
            return self.append(collection)
        # Join on the URLs only, so that new vectors are shuffled only when partitioned by cell.
        existing_urls = materialize(
            collection.select("url").join(self.entries.read(), "url", "left_semi")
        )
        maybe_existing, new_rows = split_by_keys(collection, existing_urls)
        return self.append(
            new_rows.unionByName(maybe_existing.join(existing_urls, "url", "left_anti"))
        )

    def append(self, new_rows: DataFrame, label: str = "") -> DataFrame:
        """Insert rows that are known to be new, skipping the existence check done by `add`."""
        new_rows = new_rows.dropna(subset="embedding")
        tree = CellTree(self._nodes.read())
        if tree.depth:
            added = self.entries.append(_by_cell(tree.place(new_rows)), label)
        else:
            # Any entries that exist without a tree are left over from an interrupted initial build.
            all_rows = (
                self.entries.read()
                .drop("cell")
                .unionByName(new_rows.select(ARTICLE_VECTORS.names))
            )
            tree = CellTree(
                centroids_to_nodes(
                    fit_tree_centroids(all_rows, self.leaf_rows, self.fan_out)
                )
            )
            added = self.entries.replace(_by_cell(tree.place(all_rows)), label)
        self._store(tree)
        return added

    def sync(self, collection: DataFrame, label: str = "") -> DataFrame:
        """Upsert and delete entries so the index matches the collection, and return the changes."""
        source = collection.dropna(subset="embedding")
        tree = CellTree(self._nodes.read())
        if not tree.depth:
            self.entries.replace(self.entries.read().limit(0))
            return self.append(source, label).withColumn("action", F.lit("inserted"))

        row_hash = fingerprint(*ARTICLE_VECTORS.names)
        target_hash = F.col("held")
        source_hash = F.col("wanted")
        action = F.when(target_hash.isNull(), "inserted").when(
            source_hash.isNull(), "deleted"
        )
        diff = materialize(
            source.select("url", row_hash.alias("wanted"))
            .join(
                self.entries.read().select("url", row_hash.alias("held")), "url", "full"
            )
            .filter(~target_hash.eqNullSafe(source_hash))
            .select("url", action.otherwise("updated").alias("action"))
        )
        maybe_changed, _ = split_by_keys(source, diff.select("url"))
        upserts = _by_cell(tree.place(maybe_changed.join(diff, "url")))
        deletes = diff.filter("action = 'deleted'")
        changes = self.entries.merge(
            upserts.unionByName(deletes, allowMissingColumns=True), label
        )
        self._store(tree)
        return changes

    @property
    def _nodes(self) -> Table:
        return Table(self.spark, f"{self.location}/tree", NODES, sort_by=("cell",))

    def _store(self, tree: CellTree) -> None:
        entries = self.entries.snapshot()
        cell_days = entries.read().select("cell", day_number().alias("day"))
        self._nodes.replace(tree.counted(cell_days), label=str(entries.version))


class IndexSearcher(Searcher):
    """A `Searcher` backed by an index. More `probes` improve recall at the cost of more work.

    Each search is compared with about as many entries as `probes` cells hold; see `CellTree.route`.
    Cosines are always exact, and result lists are always filled, regardless of the date filter.
    """

    def __init__(self, index: VectorIndex, encoder: Encoder, probes: int | None = None):
        if probes is not None and probes < 1:
            raise ValueError("a search needs at least one probe")
        self.tree, entries = index.open()
        super().__init__(entries, encoder)
        self.probes = probes or default_probes(self.tree.leaves)

    def nearest(self, queries: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
        routed = self._route(
            queries.drop("askers").withColumn("probes", F.lit(self.probes))
        )
        entries = select_entry_fields(self.entries, [*fields, "cell"])
        return find_nearest_in_cells(routed, entries, self.tree.regions())

    def recall_report(
        self, requests: DataFrame, spec: SearchSpec, probes: Sequence[int]
    ) -> DataFrame:
        """Report recall against exact search, and the search cost, for each probe count.

        A search finds an exact hit if and only if it visits the hit's cell, so all metrics follow
        from one exact search and the cells visited at each probe count. `recall` is weighted by the
        number of requests; `cells_visited` and `share_compared` (the fraction of entries compared)
        are averaged over distinct searches.
        """
        queries = materialize(self.queries(requests, spec))
        exact_searcher = Searcher(
            self.entries.withColumnRenamed("cell", "home"), self.encoder
        )
        hit_cells = exact_searcher.nearest(queries, ["home"]).groupBy(
            F.col("search").alias("asked")
        )
        hit_cells = hit_cells.agg(F.collect_list("home").alias("homes"))

        trials = queries.withColumn(
            "setting", F.explode(F.lit(list(probes)))
        ).withColumns(
            {
                "asked": F.col("search"),
                "search": F.concat(
                    "search", F.col("setting").cast("string").cast("binary")
                ),
                "probes": F.col("setting"),
            }
        )
        trials = materialize(
            self._route(trials).select("setting", "asked", "askers", "visits")
        )
        cost_metrics = (
            trials.select("setting", F.explode("visits").alias("cell"))
            .groupBy("setting", "cell")
            .agg(F.count("*").alias("visitors"))
            .join(self.entries.groupBy("cell").count(), "cell")
            .groupBy("setting")
            .agg(F.sum(F.col("visitors") * F.col("count")).alias("comparisons"))
        )

        num_requests = F.col("askers")
        num_found = F.size(
            F.filter("homes", lambda cell: F.array_contains("visits", cell))
        )
        recall_metrics = (
            trials.join(hit_cells, "asked")
            .groupBy("setting")
            .agg(
                F.lit(self.tree.leaves).alias("cells"),
                F.sum(num_requests).alias("requests"),
                F.count("*").alias("searches"),
                (
                    F.sum(num_requests * num_found)
                    / F.sum(num_requests * F.size("homes"))
                ).alias("recall"),
                F.avg(F.size("visits")).alias("cells_visited"),
            )
        )
        total_pairs = F.col("searches") * float(self.tree.size)
        return (
            recall_metrics.join(cost_metrics, "setting")
            .withColumn("share_compared", F.col("comparisons") / total_pairs)
            .withColumnRenamed("setting", "probes")
        )

    def _route(self, queries: DataFrame) -> DataFrame:
        upper_bound = F.lit(max(self.tree.size, 1))
        capped_cols = {
            name: F.least(name, upper_bound).cast("int") for name in ("k", "probes")
        }
        return self.tree.route(
            queries.dropna(subset="embedding").withColumns(capped_cols)
        )


def _by_cell(entries: DataFrame) -> DataFrame:
    """Partition entries by cell for writing. The rebalance hint splits skewed partitions."""
    return entries.hint("rebalance", "cell")
