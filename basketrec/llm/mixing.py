"""Temperature mixing: a training stream in which no source drowns out the others.

A source's weight is its share of the tokens raised to an exponent between 0 (all sources alike)
and 1 (as found). Its documents are hashed into blocks, and each epoch runs through the blocks in a
new pseudo-random order until the source's part of the token budget is spent. Blocks are small and
spread over the cluster, whatever the size of their source. All of it is DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from basketrec.llm.frames import store, with_exclusive_cumsum
from basketrec.operators.groups import with_row_number, skewed_join

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class SourceSizes:
    """How many sources have each token count.

    Distinct counts that sum to at most N number under sqrt(2N), however many sources there are.
    """

    sources: Mapping[int, int]

    def mass(self, exponent: float) -> float:
        """The sum of all sizes raised to ``exponent``, by which weights are normalised."""
        return math.fsum(n * size**exponent for size, n in self.sources.items())

    def entropy(self, exponent: float) -> float:
        """The entropy of the weights, as a share of that of equal weights."""
        if self.mass(0) < 2:
            return 1.0
        mass = self.mass(exponent)
        logs = math.fsum(
            n * size**exponent * math.log(size) for size, n in self.sources.items()
        )
        return (math.log(mass) - exponent * logs / mass) / math.log(self.mass(0))

    def epochs(self, exponent: float, budget: int) -> float:
        """How often the smallest source, which is repeated most, is read."""
        return budget * min(self.sources) ** (exponent - 1) / self.mass(exponent)

    def choose_exponent(
        self, budget: int, target_entropy: float, max_epochs: float
    ) -> float:
        """The largest exponent that reaches the entropy, raised if it repeats a source too much."""
        if not self.sources:
            return 1.0
        if self.epochs(1, budget) > max_epochs:
            raise ValueError(
                f"{budget} tokens are more than {max_epochs} epochs of the corpus"
            )
        even = _bisect_nearest_allowed(
            1.0, 0.0, lambda exponent: self.entropy(exponent) >= target_entropy
        )
        return _bisect_nearest_allowed(
            even, 1.0, lambda exponent: self.epochs(exponent, budget) <= max_epochs
        )


def count_words(text: str = "text") -> Column:
    """The number of runs of characters other than ASCII white space."""
    return regexp_count(text, lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    block_tokens: int = 32_768,
    seed: int = 0,
    source: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """One row for each time that a document is drawn into a stream of ``budget`` tokens.

    ``budget`` defaults to the size of the corpus, and ``tokens`` to :func:`count_words`. The
    weights get ``target_entropy`` times the entropy of equal ones, unless that would read a source
    more than ``max_epochs`` times. Each source overshoots its part by less than one document, and
    none of its documents is drawn again before all have been drawn.

    Added, in place of any columns of the same names, are ``n_tokens``, ``source_weight``,
    ``exponent``, ``epoch`` and the order of the stream, ``(block_position, place)``, all counted
    from 0. Each source's blocks are spread evenly along the stream.

    Documents without tokens, such as null and empty texts, are never drawn. Null is a source like
    any other. Repeated rows are separate documents, dealt over many blocks if they overfill one.
    Ids may be null, and an empty table gives an empty stream. The result depends on ``seed``, not
    on partitioning.
    """
    if not (0 <= target_entropy <= 1 and max_epochs > 0 and block_tokens > 0):
        raise ValueError(
            "target_entropy must lie in [0, 1]; max_epochs and block_tokens above 0"
        )
    if budget is not None and budget < 0:
        raise ValueError("budget must not be negative")
    counted = (count_words() if tokens is None else tokens).cast("long")
    rows = docs.select(
        struct("*").alias("row"),
        struct(col(source).alias("name")).alias("source"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        # As a generator, the count is not worked out a second time for the filter.
        explode(array(counted)).alias("n_tokens"),
    ).where("n_tokens > 0")

    rows, lengths = _redistribute_duplicates(rows, block_tokens)
    sources = store(lengths.groupBy("source").agg(F.sum("n_tokens").alias("size")))
    sizes = SourceSizes(dict(sources.groupBy("size").count().collect()))
    budget = round(sizes.mass(1)) if budget is None else budget
    exponent = sizes.choose_exponent(budget, target_entropy, max_epochs)
    weight = F.pow("size", lit(exponent)) / sizes.mass(exponent)
    quota = F.round(weight * budget).cast("long")
    sources = sources.withColumns({"source_weight": weight, "quota": quota})

    def in_blocks(documents: DataFrame) -> DataFrame:
        block = pmod("draw", ceil(col("size") / block_tokens))
        return skewed_join(documents, sources, ["source"]).withColumn("block", block)

    blocks = in_blocks(lengths).groupBy("source", "size", "quota", "block")
    visits = _schedule_blocks(blocks.agg(F.sum("n_tokens").alias("block_size")), seed)
    return _sample_documents(
        in_blocks(rows).withColumn("exponent", lit(exponent)), visits
    )


def _bisect_nearest_allowed(
    wanted: float, safe: float, is_allowed: Callable[[float], bool]
) -> float:
    """The allowed value nearest to ``wanted``, found by bisection towards ``safe``."""
    if is_allowed(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        middle = (wanted + safe) / 2
        wanted, safe = (wanted, middle) if is_allowed(middle) else (middle, safe)
    return safe


def _redistribute_duplicates(
    rows: DataFrame, block_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """The rows, and the same without their content, with no ``draw`` that overfills a block.

    Rows equal in id and text hash alike. Where they are too many, they are numbered in ranges and
    each is drawn by its number.
    """
    key = ["source", "draw"]
    lengths = store(rows.drop("row"))
    repeats = lengths.groupBy(*key).agg(
        count("*").alias("n"), F.sum("n_tokens").alias("size")
    )
    crowded = store(repeats.where(f"n > 1 AND size > {block_tokens}").select(*key))
    if crowded.isEmpty():
        return rows, lengths

    # Only rows that are equal throughout are ordered by where they happened to be read.
    order = {
        "content": xxhash64(col("row").cast("string")),
        "read_at": monotonically_increasing_id(),
    }
    copies = store(skewed_join(rows, crowded, key, "left_semi").withColumns(order))
    copies = with_row_number(copies, key, list(order), "copy")
    copies = copies.withColumn("draw", xxhash64("draw", "copy"))

    def redrawn(table: DataFrame) -> DataFrame:
        others = skewed_join(table, crowded, key, "left_anti")
        return others.unionByName(copies.select(*table.columns))

    return redrawn(rows), store(redrawn(lengths))


def _schedule_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Each visit to a block: its epoch, its position, and the source's ``unspent`` tokens then."""
    epoch = explode(sequence(lit(0), expr("(quota - 1) DIV size")))
    turn = xxhash64(lit(seed), "source", "epoch", "block") / 2.0**64 + 0.5
    permuted = store(
        blocks.where("quota > 0").withColumn("epoch", epoch).withColumn("turn", turn)
    )
    visits = store(
        with_exclusive_cumsum(
            permuted,
            ["source", "epoch"],
            ["turn", "block"],
            col("block_size"),
            "earlier",
        )
        .withColumn("unspent", expr("quota - epoch * size - earlier"))
        .where("unspent > 0")
        .withColumn(
            "progress", expr("1 - (unspent - least(block_size, unspent) / 2) / quota")
        )
    )
    placed = with_exclusive_cumsum(
        visits, [], ["progress", "source"], lit(1), "block_position"
    )
    return store(placed.select("source", "block", "epoch", "block_position", "unspent"))


def _sample_documents(rows: DataFrame, visits: DataFrame) -> DataFrame:
    """The documents of each visited block, as far as they start within the unspent tokens."""
    in_block = Window.partitionBy("source", "block").orderBy("draw")
    so_far = F.sum("n_tokens").over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    drawn = (
        rows.withColumns({"place": row_number().over(in_block) - 1, "so_far": so_far})
        .join(visits, ["source", "block"])
        .where("so_far - n_tokens < unspent")
    )
    row = col("row")
    for name in (
        "n_tokens",
        "source_weight",
        "exponent",
        "epoch",
        "block_position",
        "place",
    ):
        row = row.withField(name, col(name))
    return drawn.select(row.alias("row")).select("row.*")
