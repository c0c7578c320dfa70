"""Boilerplate removal: drop lines that appear on many distinct sites.

Distinct sites per line are estimated with a HyperLogLog sketch that is merged before and after the
shuffle, so even a line on a third of all pages costs only a few kilobytes. Exact counts are
computed only for lines whose estimate is close to the threshold. Uses only DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from basketrec.llm.frames import document_key, store, materialize_result
from basketrec.operators.groups import skewed_join

MIN_SITES = 8
SKETCH_BITS = 12
# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERROR_MARGIN = 6


def extract_line_occurrences(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return ``(document, site, position, line_hash)`` for every non-blank line.

    Text is split on line feeds, and each line is trimmed of spaces, tabs and carriage returns
    before hashing. Sites are also hashed; null sites remain null.
    """
    texts = docs.select(
        document_key().alias("document"),
        when(isnotnull(site_col), xxhash64(site_col)).alias("site"),
        "text",
    )
    exploded_lines = posexplode(split("text", "\n")).alias("position", "line")
    trimmed_line = btrim("line", lit(" \t\r"))
    return (
        texts.select("document", "site", exploded_lines)
        .where(trimmed_line != "")
        .select(
            "document", "site", "position", xxhash64(trimmed_line).alias("line_hash")
        )
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``(line_hash, n_sites, is_exact)`` for lines on at least ``min_sites`` sites.

    ``occurrences`` is scanned twice. Each sketch has ``2 ** sketch_bits`` registers; with fewer
    registers, more lines need an exact count.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = max(
        1.0, _STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    approx_n_sites = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias(
        "n_sites"
    )
    estimates = occurrences.groupBy("line_hash").agg(approx_n_sites)
    candidates = store(estimates.where(col("n_sites") >= min_sites - margin))
    is_confident = col("n_sites") > min_sites + margin

    borderline_lines = candidates.where(~is_confident).select("line_hash")
    exact_counts = (
        skewed_join(occurrences, borderline_lines, ["line_hash"], "left_semi")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"))
        .where(col("n_sites") >= min_sites)
    )
    approx_counts = candidates.where(is_confident).withColumn("is_exact", lit(False))
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", lit(True)))


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from each row's ``text``.

    Adds or overwrites ``n_lines`` (the count before removal) and ``n_removed``. With
    ``keep_first``, each line is retained in the lowest-id document that contains it, so a
    syndicated article is not removed from the corpus entirely.

    Blank lines and lines on fewer sites are kept, regardless of how often they repeat. Null text
    remains null and has zero lines; text with every line removed becomes empty. Rows with a null
    site are cleaned but do not contribute to site counts. Rows with null or duplicate ids are each
    cleaned based on their own text. Empty input returns an empty result.
    """

    def find_positions_to_remove() -> DataFrame:
        occurrences = store(extract_line_occurrences(docs, site_col))
        boilerplate = store(find_boilerplate_lines(occurrences, min_sites, sketch_bits))
        matches = skewed_join(occurrences, boilerplate, ["line_hash"], "left_semi")
        if keep_first:
            first_docs = matches.groupBy("line_hash").agg(
                F.min("document").alias("first")
            )
            matches = skewed_join(matches, first_docs, ["line_hash"]).where(
                "document != first"
            )
        return matches.groupBy("document").agg(collect_set("position").alias("cut"))

    removals = materialize_result(find_positions_to_remove)
    rows = docs.select(struct("*").alias("row"), document_key().alias("document"))
    # Removals grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting
    # the texts.
    split_docs = skewed_join(
        rows, removals.hint("shuffle_hash"), ["document"], "left"
    ).select("row", "cut", split("row.text", "\n").alias("lines"))
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "cut")
    cleaned_text = array_join(
        transform(kept_positions, lambda pos: get("lines", pos)), "\n"
    )
    cleaned_row = (
        col("row")
        .withField("text", when(isnull("cut"), col("row.text")).otherwise(cleaned_text))
        .withField("n_lines", coalesce(array_size("lines"), lit(0)).cast("long"))
        .withField("n_removed", coalesce(array_size("cut"), lit(0)).cast("long"))
    )
    return split_docs.select(inline(array(cleaned_row)))
