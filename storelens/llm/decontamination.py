"""Benchmark decontamination using spaced seeds, which match passages despite word substitutions.

A seed is the hash of the words at a mask's 1 positions; its 0 positions are wildcards (Ma, Tromp and Li,
"PatternHunter", 2002). Documents and benchmark items are joined on their seeds, and each hit is verified by comparing
the surrounding words. The masks are lossless: wherever the substitutions fall in a window, some mask avoids them all.
Words are lowercase alphanumeric tokens, so matching ignores case, spacing and punctuation.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from storelens.functions.expressions import evaluate_once
from storelens.llm.columns import index_range, null_to_empty, alphanumeric_tokens
from storelens.operators.joins import salted_join

# Maximum number of 64-bit rows in the broadcast Bloom filter, regardless of benchmark size.
_SIEVE_SLOTS = 1 << 20
MAX_BROADCAST_BYTES = 64 << 20
# Upper bound on the size of a seed row: its words, an offset and padding per word, and the other fields.
_ROW_BYTES_EXPR = "octet_length(concat_ws('', theirs)) + 16 * size(theirs) + 80"


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings. An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than ``fewest_words`` are ignored
    because they could match by chance.
    """

    window: int = 13
    substitutions: int = 2
    fewest_words: int = 8
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        if self.shortest_mask > self.fewest_words:
            raise ValueError(f"No mask fits into an item of {self.fewest_words} words")
        mask_placements = [
            {start + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in mask_placements
            ):
                raise ValueError(
                    f"The masks miss a window whose words {substituted} are replaced"
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed hit from the start of a window containing it."""
        return self.window - self.shortest_mask


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find all windows shared by a document (``doc_id``, ``text``) and a benchmark item (``item_id``, ``text``).

    Output columns: ``doc_id``, ``item_id``, ``item_words`` (the item's length), ``doc_start`` and ``item_start``
    (zero-based word offsets), ``length`` and ``substitutions``. Null text is treated as empty, and duplicate rows
    count once. Texts are never truncated. The result is empty if either input is empty.

    With their context words, the item seeds are about 100 times larger than the source text, which Spark's size
    estimate misses. Their size is therefore measured explicitly: above ``broadcast_bytes``, the broadcast join is
    replaced by a shuffle join that salts hot keys.
    """
    item_seeds = _generate_seeds(
        benchmark.select("item_id", "text").distinct(), "item_id", config
    )
    slot = pmod("seed", lit(_SIEVE_SLOTS))
    bit = expr("shiftleft(1L, CAST(seed >>> 58 AS int))")
    bloom_filter = item_seeds.groupBy(slot.alias("slot")).agg(bit_or(bit).alias("bits"))
    # The Bloom filter drops nearly all corpus seeds in the scan stage, before any shuffle.
    candidates = _generate_seeds(documents, "doc_id", config).join(
        broadcast(bloom_filter),
        (slot == col("slot")) & (col("bits").bitwiseAND(bit) != 0),
        "left_semi",
    )
    context = array(
        *(
            get("words", col("at") + offset)
            for offset in range(-config.reach, config.window)
        )
    )
    doc_contexts = candidates.select(
        "seed", "doc_id", col("at").alias("doc_at"), context.alias("ours")
    )
    item_contexts = item_seeds.select(
        "seed",
        "item_id",
        "at",
        size("words").alias("item_words"),
        context.alias("theirs"),
    )
    if (
        item_contexts.selectExpr(f"sum({_ROW_BYTES_EXPR})").first()[0] or 0
    ) <= broadcast_bytes:
        hits = doc_contexts.join(broadcast(item_contexts), "seed")
    else:
        hits = salted_join(doc_contexts, item_contexts.hint("merge"), ["seed"])
    return hits.select(
        "doc_id", "item_id", "item_words", inline(_verified_windows(config))
    ).distinct()


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``contaminated``, ``n_items`` (items overlapped) and ``item_share``.

    ``item_share`` is the largest fraction of any single item's words covered by the overlaps. Rows with the same id
    are aggregated, and rows with a null id are dropped. Texts are never truncated. An empty benchmark flags nothing,
    and empty ``documents`` produces no rows.
    """
    covered_positions = array_distinct(
        flatten(collect_set(expr("sequence(item_start, item_start + length - 1)")))
    )
    overlap_stats = (
        find_overlaps(documents, benchmark, config)
        .groupBy("doc_id", "item_id", "item_words")
        .agg((size(covered_positions) / col("item_words")).alias("share"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.max("share").alias("item_share"))
    )
    flagged = (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(overlap_stats, "doc_id", "left")
        .fillna(0)
    )
    return flagged.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "item_share"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose ``doc_id`` overlaps a benchmark item, and rows with a null id, which cannot be verified."""
    contaminated_ids = (
        find_overlaps(documents, benchmark, config).select("doc_id").distinct()
    )
    return documents.dropna(subset="doc_id").join(
        contaminated_ids, "doc_id", "left_anti"
    )


def _generate_seeds(texts: DataFrame, id_col: str, config: MatchConfig) -> DataFrame:
    """Return ``(id_col, words, at, seed)`` for each position where a mask fits.

    Spark's generated code shares the ``words`` array across the exploded rows.
    """

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_words = [
            get("words", col("at") + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        return when(
            col("at") + len(mask) <= size("words"),
            xxhash64(lit(mask_index), *seed_words),
        )

    return (
        texts.select(
            id_col,
            evaluate_once(alphanumeric_tokens(null_to_empty("text"))).alias("words"),
        )
        .filter(size("words") >= config.fewest_words)
        .select(
            "*",
            explode(index_range(size("words") - (config.shortest_mask - 1))).alias(
                "at"
            ),
        )
        .select(
            "*",
            explode(
                array(
                    *(
                        hash_seed(*indexed_mask)
                        for indexed_mask in enumerate(config.masks)
                    )
                )
            ).alias("seed"),
        )
        .filter("seed IS NOT NULL")
    )


def _verified_windows(config: MatchConfig) -> Column:
    """Return the windows around a seed hit that fit inside both texts and are within the substitution limit."""
    length = least("item_words", lit(config.window))
    max_substitutions = when(length == config.window, config.substitutions).otherwise(0)

    def compare_window(offset: Column) -> Column:
        doc_window = F.slice("ours", offset + 1, length)
        item_window = F.slice("theirs", offset + 1, length)
        # Out-of-bounds words are null, which makes the sum null and filters out the window.
        mismatches = zip_with(
            doc_window, item_window, lambda x, y: (x != y).cast("int")
        )
        return struct(
            (col("doc_at") + offset - config.reach).alias("doc_start"),
            (col("at") + offset - config.reach).alias("item_start"),
            length.alias("length"),
            aggregate(mismatches, lit(0), lambda acc, x: acc + x).alias(
                "substitutions"
            ),
        )

    windows = transform(sequence(lit(0), lit(config.reach)), compare_window)
    return F.filter(
        windows, lambda window: window["substitutions"] <= max_substitutions
    )
