"""Remove boilerplate (lines that appear on many different sites) using only Spark SQL.

A line repeated many times on one site may be real content, whereas a line shared by many sites is a banner, notice or
menu. Lines are therefore classified by distinct site count rather than occurrence count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.relational import TEXT, join_on_row_key, row_key, salted_join
from salesmart.sources.files import Location
from salesmart.sources.scratch import materialize, create_work_folder

MIN_SITES = 5
HLL_LG_CONFIG_K = 11

_TRIM_CHARACTERS = " \t\x0b\x0c\r"
# Estimates within this many standard errors of the threshold are replaced by exact counts.
_ERROR_MARGIN_SIGMAS = 6
# A line with this many occurrences may need salting in a join, even if they are all on one site.
_FREQUENT_LINE_THRESHOLD = 100


def find_boilerplate_lines(
    documents: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = HLL_LG_CONFIG_K,
) -> DataFrame:
    """Return the lines that `remove_boilerplate` removes.

    The columns are `line` (MD5 hash), `n_occurrences`, `n_sites` and `exact` (whether `n_sites` is an exact count).
    """
    with create_work_folder(documents.sparkSession, "lines") as scratch:
        line_stats_df, _ = _compute_line_stats(
            documents, site_col, min_sites, sketch_bits, scratch
        )
        return materialize(
            line_stats_df.filter(F.col("n_sites") >= min_sites).drop("first")
        )


def remove_boilerplate(
    documents: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = HLL_LG_CONFIG_K,
    spare_originals: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites from each `text`, and add `n_removed_lines`.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines are retained, and retained
    lines are unchanged. Distinct sites are estimated with HyperLogLog sketches of `2 ** sketch_bits` registers, and
    counted exactly near the threshold. Detection shuffles only hashes, and removal shuffles the texts once.

    An article republished on many sites is removed from all of them. With `spare_originals`, a document keeps the lines
    that appear under no smaller id if they make up more than half of its text, so one copy is retained.

    No rows are dropped: null texts stay null, and all-boilerplate texts become empty. Rows with a null site are cleaned
    but do not contribute to site counts. Duplicate rows and rows with a null id are cleaned normally. Other columns are
    preserved, except that an existing `n_removed_lines` is replaced. Empty input gives an empty result.
    """
    with create_work_folder(documents.sparkSession, "lines") as scratch:
        line_stats_df, candidates_df = _compute_line_stats(
            documents, site_col, min_sites, sketch_bits, scratch
        )
        boilerplate_df = salted_join(
            candidates_df, line_stats_df, "line", "n_occurrences", "row_key"
        ).filter(F.col("n_sites") >= min_sites)
        is_original = F.col("row_key") == F.col("first")
        keep_original = F.lit(spare_originals) & (
            F.sum(F.when(is_original, F.col("share"))) > 0.5
        )
        positions_to_remove = F.when(
            keep_original, F.collect_set(F.when(~is_original, F.col("position")))
        ).otherwise(F.collect_set("position"))
        by_row = (
            boilerplate_df.select("row_key", "first", "position", "share")
            .distinct()
            .groupBy("row_key")
        )
        # Store the positions under the output column's name so they cannot collide with a preserved input column.
        removals_df = materialize(
            by_row.agg(positions_to_remove.alias("n_removed_lines"))
        )

    positions = F.col("n_removed_lines")
    cleaned = F.when(positions.isNull(), F.expr(TEXT)).otherwise(
        F.array_join(_remove_at_positions(_split_lines(), positions), "\n")
    )
    count = F.coalesce(F.array_size(positions), F.lit(0))
    return join_on_row_key(documents, removals_df).withColumns(
        {"text": cleaned, "n_removed_lines": count}
    )


def _compute_line_stats(
    documents: DataFrame,
    site_col: str,
    min_sites: int,
    sketch_bits: int,
    scratch: Location,
) -> tuple[DataFrame, DataFrame]:
    """Return the site counts and the occurrences of candidate lines, i.e. those that may reach `min_sites`."""
    occurrences_df = materialize(
        _extract_line_occurrences(documents, site_col), scratch
    )

    # Sketches are aggregated map-side, so even a very common line sends only one sketch per task to its reducer.
    site_hash = F.when(F.isnotnull("site"), F.xxhash64("site"))
    estimates_df = occurrences_df.groupBy("line").agg(
        F.count("*").alias("n_occurrences"),
        F.hll_sketch_estimate(F.hll_sketch_agg(site_hash, sketch_bits)).alias(
            "estimate"
        ),
    )
    margin = max(1.0, min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / 2 ** (sketch_bits / 2))
    estimate = F.col("estimate")
    count = F.col("n_occurrences")
    flagged_df = estimates_df.withColumns(
        {
            "suspect": (estimate >= min_sites - margin) & (count >= min_sites),
            "exact": estimate <= min_sites + margin,
        }
    )
    common_lines_df = materialize(
        flagged_df.filter(F.col("suspect") | (count >= _FREQUENT_LINE_THRESHOLD)),
        scratch,
    )
    candidates_df = salted_join(
        occurrences_df, common_lines_df, "line", "n_occurrences", "row_key"
    ).filter("suspect")
    candidates_df = materialize(
        candidates_df.select(*occurrences_df.columns, "exact"), scratch
    )

    exact_counts_df = candidates_df.groupBy("line").agg(
        F.count_distinct(F.when(F.col("exact"), F.col("site"))).alias("counted"),
        F.min("row_key").alias("first"),
    )
    line_stats_df = common_lines_df.join(exact_counts_df, "line").selectExpr(
        "line",
        "n_occurrences",
        "IF(exact, counted, estimate) AS n_sites",
        "exact",
        "first",
    )
    return materialize(line_stats_df, scratch), candidates_df


def _extract_line_occurrences(documents: DataFrame, site_col: str) -> DataFrame:
    keyed_df = documents.select(
        row_key().alias("row_key"),
        F.col(site_col).cast("string").alias("site"),
        F.octet_length(F.expr(TEXT)).alias("size"),
        "text",
    )
    lines_df = keyed_df.select(
        "row_key",
        "site",
        "size",
        F.posexplode(_split_lines()).alias("position", "line"),
    )
    trimmed = F.btrim("line", F.lit(_TRIM_CHARACTERS))
    share = F.try_divide(F.octet_length("line"), "size").cast("float")
    return lines_df.filter(trimmed != "").select(
        "row_key",
        "site",
        "position",
        share.alias("share"),
        F.unhex(F.md5(trimmed)).alias("line"),
    )


def _split_lines() -> Column:
    return F.split(F.expr(TEXT), "\n")


def _remove_at_positions(lines: Column, positions: Column) -> Column:
    """Remove the elements at `positions` in linear time. The outer `transform` makes Spark split the text only once."""

    def drop_positions(line_array: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(line_array) - 1), positions
        )
        return F.transform(remaining_positions, lambda position: line_array[position])

    return F.transform(F.array(lines), drop_positions)[0]
