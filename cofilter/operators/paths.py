"""Two-hop traversal from a `subject`, through a linked `via`, to every `peer` of that via.

There are far more paths than ratings, so paths are never shuffled individually. The peers of each
via are packed into pages, which are sent to the subject's partition and exploded there. Subjects in
the same `community` are co-located, so a page is shuffled once for all of them. A heavy subject,
whose `load` (number of paths) is too large for one task, is split by peer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, lit, struct

from cofilter.functions.scores import zero_if_negligible
from cofilter.operators.communities import assign_balanced_partitions
from cofilter.operators.tiling import MAX_TASKS, ROWS_PER_TASK, task_count
from cofilter.runtime.scratch import materialize

PAGE_PEERS = 1024
MAX_BROADCAST_BYTES = 96 * 2**20
MAX_SUBJECT_LOAD = ROWS_PER_TASK // 2

# Maximum pages of a via that one task may pack. Above this, an extra shuffle distributes them.
MAX_PAGES_IN_PLACE = 8

COMPARED = ["part", "subject", "peer"]

_PAGE_HEAD = ("via", "via_support", "page")

# These fields never exceed the number of ratings, so pages can usually store them as 32-bit ints.
_COUNTS = ("peer", "peer_degree")


@dataclass(frozen=True)
class PathPartitioning:
    """A partitioning shared by traversals from the same subjects, which co-partitions them."""

    tasks: int

    @classmethod
    def of(cls, subjects: DataFrame) -> PathPartitioning:
        """Choose the number of partitions from the subjects' total `load`."""
        total_load = subjects.selectExpr("sum(double(load))").first()[0]
        return cls(task_count(subjects.sparkSession, total_load or 0))

    def part(self, *columns: str) -> str:
        """Return SQL for `part`, the partition id that `columns` hash to."""
        return f"int(pmod(xxhash64({', '.join(columns)}), {self.tasks})) AS part"

    def hashed(self, side: DataFrame) -> DataFrame:
        """Hint `side` as a hash join's build side, or use sort-merge if partitions are too large."""
        return side.hint("shuffle_hash" if self.tasks < MAX_TASKS else "merge")


@dataclass(frozen=True)
class PeerPages:
    """The adjacency list of every via, split into pages of peers.

    Attributes:
        table: `via`, `via_support`, `page`, and parallel arrays: `peers`, and one for each field.
        n_bytes: an upper bound on the size of the table in memory.
    """

    table: DataFrame
    n_bytes: int

    @classmethod
    def pack(cls, entries: DataFrame, vias: DataFrame) -> PeerPages:
        """Pack rows of `via`, `via_support`, `peer`, `peer_degree` and other fields into pages.

        `vias` has the support of every via as `n_ratings`. `n_bytes` excludes string data. Rows
        already partitioned by a join on `via_key` need no extra shuffle, unless a via is too large.
        """
        fields = [
            name for name in entries.columns if name not in ("via_key", *_PAGE_HEAD)
        ]
        page = F.expr(f"pmod(xxhash64(peer), ceil(via_support / {PAGE_PEERS})) AS page")
        n_words_expr = f"sum(n_ratings + 5 * ceil(n_ratings / {PAGE_PEERS}))"
        n_words, max_support = (
            n or 0 for n in vias.selectExpr(n_words_expr, "max(n_ratings)").first()
        )
        partition_keys = (
            ["via_key"] if max_support <= MAX_PAGES_IN_PLACE * PAGE_PEERS else []
        )
        if n_words < 2**31:
            entries = entries.withColumns(
                {name: col(name).cast("int") for name in _COUNTS}
            )
        pages = (
            entries.groupBy(*partition_keys, "via", "via_support", page)
            .agg(collect_list(struct(*fields)).alias("entries"))
            .selectExpr(*_PAGE_HEAD, *(f"entries.{name} AS {name}s" for name in fields))
        )
        return cls(materialize(pages), 8 * len(fields) * n_words)

    def is_small(self) -> bool:
        """Return whether the pages are guaranteed to fit in a broadcast."""
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def entries(self, *page_exprs: str) -> DataFrame:
        """Return one row per packed entry, with extra SQL expressions evaluated on its page."""
        return self._unpacked(self.table.selectExpr("*", *page_exprs))

    def sized_for_walks(self) -> PeerPages:
        """Return the same pages with `n_bytes` excluding `peer_rating`, which `walk` never reads."""
        n_fields = len(self._fields())
        return PeerPages(self.table, self.n_bytes // n_fields * (n_fields - 1))

    def walks_jointly(self) -> bool:
        """Return whether the pages must be shuffled and have the ratings `joint_walk` needs."""
        return not self.is_small() and "peer_rating" in self._fields()

    def settle(self, subjects: DataFrame, partitioning: PathPartitioning) -> DataFrame:
        """Assign a `home` partition to materialized subjects with a `load` and a `community`."""
        if self.is_small():
            return subjects.withColumn("home", lit(0))
        load_expr = f"IF(load <= {MAX_SUBJECT_LOAD}, load, 0)"
        assigned = assign_balanced_partitions(
            subjects, "subject", partitioning.tasks, load_expr
        )
        return materialize(assigned.withColumnRenamed("part", "home").drop("community"))

    def lightened(self, links: DataFrame, *carried: str) -> DataFrame:
        """Null out the `carried` columns that a single-page via already stores for the subject.

        Each subject must be a peer of its via. `walk` restores the values from the page after the
        shuffle. Heavy subjects do not receive whole pages, so they keep their values.
        """
        stored_cols = [] if self.is_small() else self._held(carried)
        is_recoverable = f"via_support <= {PAGE_PEERS} AND load <= {MAX_SUBJECT_LOAD}"
        return links.withColumns(
            {
                name: F.expr(f"IF({is_recoverable}, NULL, {name})")
                for name in stored_cols
            }
        )

    def walk(
        self, links: DataFrame, partitioning: PathPartitioning, *carried: str
    ) -> DataFrame:
        """Join each link's `subject`, `via` and `carried` columns to the via's other peers.

        Links must also have `via_support`, the subject's `load`, and its `home` from `settle`. The
        result is partitioned by `part`, which is the same for all rows of one subject and peer, so
        joins and aggregations whose keys include it need no further shuffle.
        """
        own = ["subject", *carried]
        if self.is_small():
            paths = self._broadcast(links, partitioning)
        else:
            paths = self._shuffled(links, partitioning, own)
        return paths.filter("subject != peer").select(
            "part", "via", *own, *self._fields()
        )

    def joint_walk(
        self,
        links: DataFrame,
        partitioning: PathPartitioning,
        carried: Sequence[str],
        ratio: Fraction | None,
    ) -> tuple[DataFrame, DataFrame]:
        """Traverse requests and ratings together, shuffling a page once per partition for both.

        Links are as in `walk`, plus the subject's `mean` and `stars`, which is null for requests.
        Returns the request paths, with the peer fields that match `carried` columns, and the rating
        paths between the same subjects and peers, with `value` and `peer_value`.

        A page that no request in the partition needs is shuffled with only its peers and their
        stars, one byte each if all are multiples of 0.5. The means come from the request paths.

        With a `ratio`, peers outside `degree_within_ratio_expr` for the degree range of a page's
        subjects are pruned, so only pairs within that ratio are guaranteed to get all their paths.
        """
        request_cols = ["mean", *carried]
        detail_cols = ["peer_value", *(f"peer_{name}" for name in self._held(carried))]
        own = ["subject", "stars", *request_cols]
        fields = ["peer", "peer_half", "peer_rating", *detail_cols]
        all_half_stars = "forall(peer_ratings, stars -> stars * 2 = rint(stars * 2))"
        pages = self.table.selectExpr(
            "* EXCEPT (via_support, peer_ratings)",
            f"IF({all_half_stars}, transform(peer_ratings, s -> tinyint(s * 2)), NULL) AS peer_halfs",
            f"IF({all_half_stars}, NULL, peer_ratings) AS peer_ratings",
        )
        subject = col("subject").cast(self.table.schema["peers"].dataType.elementType)
        link_cols = [subject.alias("subject"), "stars"]
        link_cols += [
            F.expr(f"IF(stars IS NULL, {name}, NULL) AS {name}")
            for name in request_cols
        ]
        degree_bounds = ("min(degree) AS low", "max(degree) AS high")
        joined_pages = (
            _group_links_by_party(
                links, link_cols, "any(stars IS NULL) AS is_asked", *degree_bounds
            )
            .join(pages.hint("merge"), ["via", "page"])
            .withColumns(
                {"via": F.expr("IF(is_asked, via, NULL)"), "sizes": col("peer_degrees")}
            )
            .withColumns(
                {f"{c}s": F.expr(f"IF(is_asked, {c}s, NULL)") for c in detail_cols}
            )
        )
        if ratio:
            joined_pages = _filter_page_peers(
                joined_pages,
                fields,
                degree_within_ratio_expr(ratio, "low", "high", "n"),
            )
        routed_pages = _addressed(joined_pages, partitioning, own, fields).withColumns(
            {
                f"own_{name}": F.expr(f"IF(via IS NULL, NULL, own_{name})")
                for name in request_cols
            }
        )
        shuffled_pages = _repartition_for_reuse(routed_pages, partitioning)
        all_paths = (
            shuffled_pages.selectExpr("*", "posexplode(own_stars) AS (seat, stars)")
            .selectExpr(
                "*",
                *(f"own_{name}[seat] AS {name}" for name in ("subject", *request_cols)),
            )
            .selectExpr("*", "posexplode(peers) AS (slot, entry)")
            .selectExpr(
                "part", "via", *own, *(f"{name}s[slot] AS {name}" for name in fields)
            )
            .withColumns(
                {name: col(name).cast("bigint") for name in _COUNTS if name in fields}
            )
            .withColumn("peer_rating", F.expr("coalesce(peer_half / 2, peer_rating)"))
            .filter("subject != peer")
        )
        request_paths = all_paths.filter("stars IS NULL")
        means = request_paths.groupBy(*COMPARED).agg(
            F.expr("max(mean) AS mean"),
            F.expr("max(peer_rating - peer_value) AS peer_mean"),
        )
        rating_paths = (
            all_paths.filter("stars IS NOT NULL")
            .drop("mean")
            .join(partitioning.hashed(means), COMPARED)
        )
        return request_paths.select(
            *COMPARED, "via", *carried, *detail_cols
        ), rating_paths.select(
            *COMPARED,
            zero_if_negligible("stars - mean").alias("value"),
            zero_if_negligible("peer_rating - peer_mean").alias("peer_value"),
        )

    def _shuffled(
        self, links: DataFrame, partitioning: PathPartitioning, own: list[str]
    ) -> DataFrame:
        """Shuffle the output of `parcels` to its target partitions and explode it into paths."""
        shuffled_pages = self.parcels(links, partitioning, own).repartitionById(
            partitioning.tasks, "part"
        )
        link_exprs = {name: f"own_{name}[seat]" for name in own}
        for name in self._held(own):
            page_lookup = f"get(peer_{name}s, int(array_position(peers, member)) - 1)"
            link_exprs[name] = f"coalesce({link_exprs[name]}, {page_lookup})"
        exploded_links = shuffled_pages.selectExpr(
            "*", "posexplode(own_subject) AS (seat, member)"
        ).selectExpr(
            "part",
            "via",
            *(f"{expr} AS {name}" for name, expr in link_exprs.items()),
            *(f"{field}s" for field in self._fields()),
        )
        return self._unpacked(exploded_links)

    def parcels(
        self, links: DataFrame, partitioning: PathPartitioning, own: list[str]
    ) -> DataFrame:
        """Return the shuffle input: each page once per `part` that needs it, with that part's links.

        A heavy subject gets its own negative `party` key and receives one row per peer.
        """
        joined_pages = _group_links_by_party(links, own).join(
            self.table.hint("merge"), ["via", "page"]
        )
        return _addressed(joined_pages, partitioning, own, self._fields())

    def _broadcast(self, links: DataFrame, partitioning: PathPartitioning) -> DataFrame:
        """Broadcast the pages and shuffle only the links, salting heavy subjects to split peers."""
        n_salts_expr = f"greatest(ceil(load / {MAX_SUBJECT_LOAD}), 1)"
        salted_links = (
            links.withColumn(
                "share", F.expr(f"explode(sequence(0L, {n_salts_expr} - 1))")
            )
            .selectExpr(
                "*",
                f"{n_salts_expr} AS n_shares",
                partitioning.part("subject", "share"),
            )
            .repartitionById(partitioning.tasks, "part")
        )
        paths = self._unpacked(
            salted_links.join(broadcast(self.table.drop("via_support")), "via")
        )
        return paths.filter("n_shares = 1 OR peer % n_shares = share")

    def _fields(self) -> list[str]:
        return [name[:-1] for name in self.table.columns if name not in _PAGE_HEAD]

    def _held(self, columns: Sequence[str]) -> list[str]:
        """Return the subject columns that the pages also store for every peer."""
        return [name for name in columns if f"peer_{name}" in self._fields()]

    def _unpacked(self, packed: DataFrame) -> DataFrame:
        field_exprs = {
            f"{field}s": f"{field}s[slot] AS {field}" for field in self._fields()
        }
        field_exprs |= {
            f"{field}s": f"bigint({field}s[slot]) AS {field}" for field in _COUNTS
        }
        return packed.selectExpr("*", "posexplode(peers) AS (slot, entry)").selectExpr(
            *(field_exprs.get(name, name) for name in packed.columns)
        )


def fits_one_partition_expr() -> str:
    """Return a SQL predicate for subjects whose `load` fits in a single partition."""
    return f"load <= {MAX_SUBJECT_LOAD}"


def degree_within_ratio_expr(
    ratio: Fraction, low: str, high: str, peer_degree: str
) -> str:
    """Return SQL that checks if `peer_degree` is within `ratio` of a degree in [`low`, `high`]."""
    p, q = ratio.as_integer_ratio()
    return f"{peer_degree} * {q}L >= {low} * {p}L AND {peer_degree} * {p}L <= {high} * {q}L"


def _filter_page_peers(
    pages: DataFrame, fields: Sequence[str], condition: str
) -> DataFrame:
    """Keep the peers whose entry `n` in `sizes` satisfies `condition`, and drop empty pages."""
    indexes_expr = (
        f"array_compact(transform(sizes, (n, slot) -> IF({condition}, slot, NULL)))"
    )
    filter_template = "IF({0}s IS NULL, NULL, transform(slots, slot -> {0}s[slot]))"
    return (
        pages.selectExpr("*", f"explode(array({indexes_expr})) AS slots")
        .filter("size(slots) > 0")
        .withColumns(
            {f"{field}s": F.expr(filter_template.format(field)) for field in fields}
        )
    )


def _group_links_by_party(
    links: DataFrame, own: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Collect the `own` columns as `links` per `via`, `page` and `party`, with extra aggregates.

    `party` is the routing key: the subject's `home` partition, or a unique negative key if heavy.
    """
    page_expr = f"explode(sequence(0L, ceil(via_support / {PAGE_PEERS}) - 1)) AS page"
    party_expr = f"IF({fits_one_partition_expr()}, home, -1 - subject) AS party"
    return (
        links.selectExpr("*", party_expr, page_expr)
        .repartition("via", "page")
        .groupBy("via", "page", "party")
        .agg(collect_list(struct(*own)).alias("links"), *map(F.expr, agg_exprs))
    )


def _addressed(
    joined_pages: DataFrame,
    partitioning: PathPartitioning,
    own: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Assign each page its target `part`. A heavy subject's pages are hash-partitioned by peer."""
    peer_index_expr = (
        "explode(IF(party < 0, sequence(1, size(peers)), array(0))) AS single"
    )
    hashed_part_expr = (
        f"pmod(xxhash64(party, get(peers, single - 1)), {partitioning.tasks})"
    )
    return joined_pages.selectExpr("*", peer_index_expr).selectExpr(
        f"int(IF(party < 0, {hashed_part_expr}, party)) AS part",
        "via",
        *(f"links.{name} AS own_{name}" for name in own),
        *(f"IF(party < 0, slice({f}s, single, 1), {f}s) AS {f}s" for f in fields),
    )


def _repartition_for_reuse(
    routed_pages: DataFrame, partitioning: PathPartitioning
) -> DataFrame:
    """Repartition by `part` so that all consumers in a query plan reuse the same exchange.

    Spark only reuses an exchange if its consumers push the same columns and filters below it. A
    single wrapped column and a non-nullable `part` prevent column pruning and predicate pushdown.
    """
    wrapped = routed_pages.selectExpr(
        "coalesce(part, 0) AS part", "array(struct(* EXCEPT (part))) box"
    )
    return wrapped.repartitionById(partitioning.tasks, "part").selectExpr(
        "part", "inline(box)"
    )
