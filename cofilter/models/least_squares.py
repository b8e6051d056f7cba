"""Alternating least squares with biases, warm starts and exact handling of hot (skewed) ids.

Spark ML's ALS supports none of these, and solves each id within a single task. Here the ratings are
partitioned into blocks once per side. In each half-pass, one side's vectors are routed through a
grid of those blocks (`cofilter.functions.block_grid`), and one task per block solves the other side
(`cofilter.functions.rating_blocks`). A hot id is solved once from partial sums computed across
blocks, so the model does not depend on the number of blocks, apart from rounding.

Each vector is sent once to every block that needs it. To reduce that traffic, large problems
partition users and businesses by community (`cofilter.operators.communities`). Only a few passes'
shuffle files are kept on disk at any time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from cofilter.functions.block_grid import MAIL, Grid, relay_messages
from cofilter.functions.rating_blocks import (
    LAYOUT,
    SOLUTION,
    BlockSolver,
    build_block_layout,
)
from cofilter.functions.ratings import BUSINESS, KINDS, USER, opposite_kind
from cofilter.functions.scores import NEUTRAL_STARS
from cofilter.models.rating_model import RatingModel
from cofilter.operators.communities import (
    MAX_VOTER_LINKS,
    assign_balanced_partitions,
    assign_majority_community,
    initial_community_expr,
)
from cofilter.runtime.scratch import materialize, successive_tables
from cofilter.runtime.session import run_concurrently, releasing_shuffles

# Use one block per core, subject to these bounds on the number of ratings per block.
MIN_BLOCK_RATINGS = 25_000
MAX_BLOCK_RATINGS = 250_000

# Concurrent fits are limited to a total of this many full blocks per core.
BLOCKS_PER_CORE = 2

# An id is hot if its rating count exceeds this fraction of the maximum block size.
HOT_SHARE = 0.25

# Checkpoint the vectors after this many passes to bound recomputation if an executor is lost.
PASSES_PER_TABLE = 8

# Checkpoint sooner if the passes shuffle this many bytes, as shuffle files are only freed then.
SHUFFLE_BYTES_PER_TABLE = 4 * 2**30

# Label propagation stops when this fraction of edges is intra-community, or the gain is too small.
SETTLED_SHARE = 0.85
MIN_SHARE_GAIN = 0.05
MAX_ELECTIONS = 5


def max_concurrent_fits(spark: SparkSession, n_ratings: int) -> int:
    """Return how many fits of this size saturate the cores. Running more only uses extra disk."""
    n_blocks = BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(1, n_blocks * MAX_BLOCK_RATINGS // (n_ratings + 1))


class LeastSquares:
    """The ridge regressions for the valid ratings in `rows`, partitioned once for reuse by fits.

    Duplicate user-business pairs all count. Ratings between two hot ids are salted by a hash of all
    their columns, so `rows` should include a column that distinguishes duplicates.
    """

    def __init__(self, rows: DataFrame, by_community: bool = True) -> None:
        self.rows, self._spark = rows, rows.sparkSession
        stats = rows.agg(count("*"), coalesce(avg("stars"), lit(NEUTRAL_STARS)))
        n_ratings, self.mean = stats.first()
        self.n_ratings = n_ratings
        self._n_blocks = max(
            math.ceil(n_ratings / MAX_BLOCK_RATINGS),
            min(
                self._spark.sparkContext.defaultParallelism,
                n_ratings // MIN_BLOCK_RATINGS + 1,
            ),
        )
        self._grid = Grid.of(self._n_blocks)
        self._is_large = n_ratings > MAX_BLOCK_RATINGS
        with releasing_shuffles(self._spark), successive_tables(
            self._spark
        ) as checkpoint:
            self._hot = self._hot_ids(math.ceil(HOT_SHARE * MAX_BLOCK_RATINGS))
            self._homes = (
                self._homes_by_community() if by_community and self._is_large else None
            )
            assigned_ratings = (
                self._placed() if self._homes is None else checkpoint(self._placed())
            )
            layout_jobs = (
                partial(self._lay_out, assigned_ratings, kind) for kind in KINDS
            )
            self._layouts = dict(
                zip(KINDS, run_concurrently(self._spark, *layout_jobs))
            )

    def ids(self, kind: str) -> DataFrame:
        """Return each distinct `id` of `kind`, without rescanning the ratings."""
        ids = self._layouts[kind].selectExpr("block", "explode(ids) AS id")
        return self._with_home(ids, kind, "id").filter("block = home").select("id")

    def improve(self, model: RatingModel, passes: int) -> RatingModel:
        """Run `passes` ALS passes, solving businesses and then users. The loss never increases.

        Users missing from the model are initialised to zero.
        """
        with releasing_shuffles(self._spark), successive_tables(
            self._spark
        ) as checkpoint:
            messages, checkpoint_interval = self._announce(
                model, USER
            ), self._passes_per_table(model)
            for passes_left in reversed(range(passes - 1)):
                for kind in (BUSINESS, USER):
                    messages = self._answer(model, kind, messages)
                if passes_left % checkpoint_interval == 0:
                    messages = checkpoint(messages)
            users, businesses = run_concurrently(
                self._spark,
                partial(
                    self._report, model, USER, self._answer(model, BUSINESS, messages)
                ),
                partial(self._report, model, BUSINESS, messages),
            )
        return replace(model, users=users, businesses=businesses)

    def solve(self, model: RatingModel, kind: str) -> DataFrame:
        """Solve for the `bias` and `factors` of each id of `kind`, holding the other side fixed."""
        return self._report(model, kind, self._announce(model, opposite_kind(kind)))

    def _passes_per_table(self, model: RatingModel) -> int:
        """Return the checkpoint interval, based on the shuffle size of the layouts and vectors."""
        if not self._is_large:
            return PASSES_PER_TABLE
        vector_bytes = f"length(sent) / 4 * {8 * self._solver(model, USER).width}"
        blocks = self._layouts[USER].union(self._layouts[BUSINESS])
        (bytes_per_pass,) = blocks.selectExpr(
            f"sum({vector_bytes} + length(stars) + length(partners))"
        ).first()
        return max(
            1, min(PASSES_PER_TABLE, int(SHUFFLE_BYTES_PER_TABLE / bytes_per_pass))
        )

    def _hot_ids(self, threshold: int) -> dict[str, DataFrame]:
        """Return a table of each hot `id` and its index `hot`, for every kind that has hot ids.

        Each kind has fewer than `1 / HOT_SHARE` hot ids per block, so the tables can be broadcast.
        """
        if self.n_ratings <= threshold:
            return {}
        id_structs = ", ".join(
            f"struct('{kind}' AS kind, {kind}_id AS id)" for kind in KINDS
        )
        counts = (
            self.rows.selectExpr(f"inline(array({id_structs}))")
            .groupBy("kind", "id")
            .count()
        )
        hot_by_kind: dict[str, list] = {}
        for kind, id_, _ in sorted(counts.filter(f"count > {threshold}").collect()):
            hot_ids = hot_by_kind.setdefault(kind, [])
            hot_ids.append({"id": id_, "hot": len(hot_ids)})
        tables = {
            kind: pa.Table.from_pylist(hot_ids) for kind, hot_ids in hot_by_kind.items()
        }
        return {
            kind: self._spark.createDataFrame(table) for kind, table in tables.items()
        }

    def _homes_by_community(self) -> DataFrame:
        """Assign a `home` block to each `kind` and `key` (an id's hash). Keys may collide."""
        edges = self.rows.selectExpr(
            *(f"xxhash64({kind}_id) AS {kind}_key" for kind in KINDS)
        )
        business_degrees = edges.groupBy("business_key").agg(count("*").alias("load"))
        initial_community = expr(initial_community_expr("business_key", "load"))
        memberships = {
            BUSINESS: materialize(
                business_degrees.withColumn("community", initial_community)
            )
        }
        vote_expr = f"IF(load <= {MAX_VOTER_LINKS}, community, NULL) AS community"
        majority_votes = count("community").alias("n_won")
        sum_exprs = {"load": "1L", "n_cast": "int(community IS NOT NULL)"}

        def propagate_labels(*kinds: str) -> float:
            for kind in kinds:
                neighbour_key = f"{opposite_kind(kind)}_key"
                votes = edges.join(
                    memberships[opposite_kind(kind)].selectExpr(
                        neighbour_key, vote_expr
                    ),
                    neighbour_key,
                )
                memberships[kind] = materialize(
                    assign_majority_community(
                        votes, f"{kind}_key", majority_votes, **sum_exprs
                    )
                )
            return (
                memberships[USER]
                .selectExpr("sum(n_won) / greatest(sum(n_cast), 1)")
                .first()[0]
            )

        intra_fraction = propagate_labels(USER)
        for _ in range(MAX_ELECTIONS):
            prev_fraction = intra_fraction
            intra_fraction = propagate_labels(BUSINESS, USER)
            if not prev_fraction + MIN_SHARE_GAIN <= intra_fraction < SETTLED_SHARE:
                break
        users, businesses = (
            memberships[kind].selectExpr(
                f"'{kind}' AS kind", f"{kind}_key AS key", "community", "load"
            )
            for kind in KINDS
        )
        # A hot id's ratings go to its partners' blocks, so they add no load to its home block.
        load_expr = f"IF(load > {math.ceil(HOT_SHARE * MAX_BLOCK_RATINGS)}, 0, load)"
        assignments = assign_balanced_partitions(
            users.union(businesses), "key", self._n_blocks, load_expr
        )
        return materialize(assignments.selectExpr("kind", "key", "part AS home"))

    def _with_home(self, rows: DataFrame, kind: str, id_column: str) -> DataFrame:
        """Add each id's `home` block. Ids without ratings may be dropped."""
        key = xxhash64(id_column)
        if self._homes is None:
            return rows.withColumn("home", pmod(key, self._n_blocks).cast("int"))
        home_blocks = self._homes.filter(col("kind") == kind).drop("kind")
        return rows.withColumn("key", key).join(home_blocks, "key").drop("key")

    def _placed(self) -> DataFrame:
        """Return the ratings with `<kind>_hot` (-1 if not hot), `<kind>_home` and `<kind>_block`.

        A hot id's rating goes to its partner's home block, which usually needs that vector anyway.
        """
        rows = self.rows.selectExpr(
            "user_id", "business_id", "stars", "xxhash64(*) AS salt"
        )
        rows = rows.withColumn("salt", pmod("salt", self._n_blocks).cast("int"))
        for kind in KINDS:
            rows = self._with_home(rows, kind, f"{kind}_id")
            if kind in self._hot:
                hot_ids = self._hot[kind].withColumnRenamed("id", f"{kind}_id")
                rows = rows.join(broadcast(hot_ids), f"{kind}_id", "left")
            else:
                rows = rows.withColumn("hot", lit(-1))
            rows = rows.selectExpr(
                "* EXCEPT (hot, home)",
                f"coalesce(hot, -1) AS {kind}_hot",
                f"home AS {kind}_home",
            )
        block_exprs = (
            f"""CASE WHEN {side}_hot < 0 THEN {side}_home WHEN {other}_hot < 0 THEN {other}_home
                     ELSE salt END AS {side}_block"""
            for side, other in (KINDS, reversed(KINDS))
        )
        return rows.selectExpr("* EXCEPT (salt)", *block_exprs)

    def _lay_out(self, rows: DataFrame, kind: str) -> DataFrame:
        alias_exprs = (
            f"{side}_{name} AS {prefix}{name}"
            for side, prefix in ((kind, ""), (opposite_kind(kind), "partner_"))
            for name in ("id", "block", "home")
        )
        rows = rows.selectExpr(*alias_exprs, f"{kind}_hot AS hot", "stars")
        grid = self._grid
        if kind in self._hot:
            routes = rows.filter("block != home").select(
                "id", "home", "hot", "partner_block"
            )
            routes = routes.distinct().withColumn("block", col("home"))
            rows = rows.unionByName(routes, allowMissingColumns=True)
        blocks = rows.repartitionById(self._n_blocks, "block").groupBy("block")
        return materialize(
            blocks.applyInArrow(lambda block: build_block_layout(block, grid), LAYOUT)
        )

    def _solver(self, model: RatingModel, kind: str) -> BlockSolver:
        use_biases = model.settings.use_biases
        regularization = model.settings.regularization
        vector_size = use_biases + model.settings.n_factors
        return BlockSolver(
            self._grid,
            kind in self._hot,
            vector_size,
            use_biases,
            model.mean,
            regularization,
        )

    def _announce(self, model: RatingModel, kind: str) -> DataFrame:
        """Build the messages that send one side's current vectors to the other side's blocks."""
        vector_expr = (
            "concat(array(bias), factors)" if model.settings.use_biases else "factors"
        )
        vectors = model.side(kind).selectExpr("id", f"{vector_expr} AS vector")
        vectors = self._with_home(vectors, kind, "id").withColumnRenamed(
            "home", "block"
        )
        block_func = self._solver(model, kind).announce
        return self._relayed(
            self._in_blocks(kind, vectors, block_func, MAIL, with_ids=True)
        )

    def _answer(self, model: RatingModel, kind: str, messages: DataFrame) -> DataFrame:
        """Solve one side from the other side's `messages` and return its vectors as messages."""
        solver = self._solver(model, kind)
        messages = self._with_shares_summed(kind, messages, solver)
        return self._relayed(self._in_blocks(kind, messages, solver.answer, MAIL))

    def _report(self, model: RatingModel, kind: str, messages: DataFrame) -> DataFrame:
        """Solve one side from the other side's `messages` and return it as a model table."""
        solver = self._solver(model, kind)
        messages = self._with_shares_summed(kind, messages, solver)
        n_biases = int(solver.use_biases)
        solutions = materialize(
            self._in_blocks(kind, messages, solver.report, SOLUTION, with_ids=True)
        )
        return solutions.selectExpr(
            "id",
            "n_ratings",
            f"{'solution[0]' if n_biases else '0D'} AS bias",
            f"slice(solution, {n_biases + 1}, {solver.width - n_biases}) AS factors",
        )

    def _with_shares_summed(
        self, kind: str, messages: DataFrame, solver: BlockSolver
    ) -> DataFrame:
        if not solver.has_hot:
            return messages
        return self._relayed(
            self._in_blocks(kind, messages, solver.share, MAIL), summing=True
        )

    def _relayed(self, messages: DataFrame, summing: bool = False) -> DataFrame:
        """Route messages through their first hop, readdressing them to their destination blocks."""
        if self._grid.n_rows == 1:
            return messages
        relays = messages.repartitionById(math.prod(self._grid), "block").groupBy(
            "block"
        )
        return relays.applyInArrow(lambda group: relay_messages(group, summing), MAIL)

    def _in_blocks(
        self,
        kind: str,
        rows: DataFrame,
        block_func: Callable,
        schema: str,
        with_ids: bool = False,
    ) -> DataFrame:
        """Cogroup the layouts of `kind` with `rows` by block, and apply `block_func` to each."""
        layouts = self._layouts[kind] if with_ids else self._layouts[kind].drop("ids")
        # Re-alias the columns with `toDF`, because one plan reads the same layouts in every pass.
        grouped_layouts, grouped_rows = (
            df.repartitionById(self._n_blocks, "block").groupBy("block")
            for df in (layouts.toDF(*layouts.columns), rows)
        )
        return grouped_layouts.cogroup(grouped_rows).applyInArrow(
            lambda key, layout, block_rows: block_func(
                key[0].as_py(), layout, block_rows
            ),
            schema,
        )
