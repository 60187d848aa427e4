"""Deduplicate lines with an exact set-similarity join, using only DataFrame functions.

Each line is represented as a set of words, sorted rarest first. To reach the similarity threshold, two sets
must share a word in their prefixes (prefix filter), have comparable sizes (length filter) and have enough
words left after the shared one (positional filter); see Xiao, Wang, Lin and Yu, "Efficient similarity joins
for near duplicate detection" (2008). Their parity bitmaps must also differ in few bits (Sandes, Teodoro and
Melo, "Bitmap filter", 2020). The filters have no false negatives, and candidates are verified on the full sets.

Prefixes and bitmaps are shuffled for all lines; full sets are shuffled only for the few that need verification.
"""

import operator
import zlib
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    crc32,
    element_at,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from reelspark.llm.columns import as_fraction, unpack_struct
from reelspark.operators.joins import broadcast_if_small, lookup
from reelspark.workspace import materialize, materialize_measured

# Number of hash slots for counting words, which fixes the size of the frequency table at one byte per slot.
# Any word order gives the same result; a more accurate frequency order yields fewer candidates.
RARITY_SLOTS = 1 << 19
# A word is hot if at least this many prefixes end in it. Its sets are first compared only with representatives.
CROWD_SIZE = 64
# Every set has a 64-bit bitmap. Sets with more words than this get a second one.
WORDS_PER_BITMAP = 80
# Number of passes in the prefix join. Each covers a subset of the words, to bound shuffle disk usage.
JOIN_PASSES = 2

# Number of rows used to collect the frequency table, and how many line numbers count as one broadcast row.
_PAGES = 64
_NUMBERS_PER_ROW = 16
# CRC32 is Spark's cheapest byte-to-number conversion, so level n is encoded as the byte with the n-th lowest CRC32.
_LEVEL_BYTES = sorted(range(256), key=lambda byte: zlib.crc32(bytes([byte])))
_OTHER_SPACES = "\t\v\f\r"
_BITMAPS = ("all_bits", "half_bits")
_DOCUMENT = ["doc_id", "version"]
_PLACE = [*_DOCUMENT, "line_no"]


def drop_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of at least ``similarity`` with an earlier line's.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. Words are split on
    ASCII whitespace, lowercased and compared as 64-bit hashes. A removed line still counts as an earlier
    line. The result has the cleaned ``text``, the original line count ``n_lines`` and the zero-based
    ``removed_lines``; these overwrite existing columns of the same names.

    Blank lines are always kept, and there is no limit on line length. A null text stays null and has no
    lines. Null ids sort last. Different texts with the same id are ordered by hash. Rows with the same id
    and text are treated as one document and all get the same result. Empty input gives empty output.
    """
    threshold = as_fraction(similarity)
    rows = docs.select(
        struct("*").alias("row"),
        coalesce(col(doc_id).cast("long"), lit(2**63 - 1)).alias("doc_id"),
        xxhash64(text).alias("version"),
        col(text).alias("text"),
    )
    lines = _extract_word_sets(rows).persist()
    try:
        sets = _deduplicate_sets(lines, threshold)
        hot_dups = _find_verified_duplicates(
            lines, sets, _find_hot_word_pairs(sets, threshold), threshold
        )
        other_dups = _find_verified_duplicates(
            lines, sets, _find_candidate_pairs(sets, hot_dups, threshold), threshold
        )
        removals = _collect_removed_lines(
            lines,
            sets.join(
                _broadcast_if_small(hot_dups.union(other_dups)), "set_no", "left_anti"
            ),
        )
    finally:
        lines.unpersist()
    return _remove_lines(rows.join(removals, _DOCUMENT, "left"), text)


def _extract_word_sets(texts: DataFrame) -> DataFrame:
    """Return the position of each non-blank line and its distinct word hashes as ``words``."""
    has_other_spaces = reduce(operator.or_, map(col("text").contains, _OTHER_SPACES))
    normalized = when(
        has_other_spaces, regexp_replace("text", f"[{_OTHER_SPACES}]", " ")
    ).otherwise(col("text"))
    lines = texts.select(
        *_DOCUMENT, posexplode(split(lower(normalized), "\n")).alias("line_no", "line")
    )
    hashes = transform(split("line", " "), lambda word: xxhash64(word))
    words = array_remove(array_distinct(hashes), xxhash64(lit("")))
    return lines.filter(trim("line") != "").select(*_PLACE, words.alias("words"))


def _deduplicate_sets(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per distinct set, with ``set_no``, ``n_copies``, its first position and the filter columns."""
    frequency_levels = lit(_compute_frequency_levels(lines))

    def frequency_rank(word: Column) -> Column:
        level = crc32(substring(frequency_levels, _hash_slot(word), 1))
        return shiftleft(level, 31).bitwiseXOR(shiftrightunsigned(word, 9))

    def parity_bitmap(bit_expr: str) -> Column:
        return expr(
            f"aggregate(words, 0L, (bits, word) -> bits ^ shiftleft({bit_expr}, int(word & 63)))"
        )

    # The low six bits of a word hash select the bit to flip; the seventh decides whether it counts in half_bits.
    ranked = lines.select(
        *_PLACE,
        sort_array(transform("words", frequency_rank)).alias("ranks"),
        parity_bitmap("1L").alias("all_bits"),
        when(
            F.size("words") > WORDS_PER_BITMAP,
            shiftrightunsigned(parity_bitmap("word & 64"), 6),
        ).alias("half_bits"),
    )
    size = F.size("ranks")
    prefix_ranks = F.slice("ranks", 1, size - _ceil_multiply(size, threshold) + 1)
    prefix = transform(
        prefix_ranks, lambda rank: rank.bitwiseAND(2**31 - 1).cast("int")
    )
    line_struct = struct(
        *_PLACE, size.alias("size"), "half_bits", prefix.alias("prefix")
    ).alias("line")
    hashed = ranked.select("all_bits", xxhash64("ranks").alias("digest"), line_struct)
    deduped = hashed.groupBy("digest", "all_bits").agg(
        F.min("line").alias("first"), count("*").alias("n_copies")
    )
    set_no = monotonically_increasing_id().alias("set_no")
    return materialize(deduped.select(set_no, "n_copies", "all_bits", "first.*"))


def _compute_frequency_levels(lines: DataFrame) -> bytes:
    """Count the words of all lines per hash slot and quantize each count to one of 256 logarithmic levels."""
    counts = (
        lines.select(explode_outer("words").alias("word"))
        .groupBy(_hash_slot(col("word")).alias("slot"))
        .count()
    )
    entry = col("slot").cast("long") * 256 + floor(4 * log2("count"))
    table = bytearray(_LEVEL_BYTES[:1] * RARITY_SLOTS)
    for _, entries in (
        counts.filter("count > 1")
        .groupBy(col("slot") % _PAGES)
        .agg(collect_list(entry))
        .collect()
    ):
        for packed in entries:
            table[packed // 256] = _LEVEL_BYTES[packed % 256]
    return bytes(table)


def _find_hot_word_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set that has a hot word in its prefix with that word's earliest and most frequent sets.

    This resolves a line with millions of variants in linear time, before the join can generate all their pairs.
    """
    last_word_counts = sets.groupBy(element_at("prefix", -1).alias("word")).count()
    hot_words = materialize(
        last_word_counts.filter(col("count") >= CROWD_SIZE).select("word")
    )
    members = sets.withColumn("word", explode("prefix")).join(
        _broadcast_if_small(hot_words), "word", "left_semi"
    )
    members = materialize(members.drop("prefix")).withColumn(
        "x", struct("set_no", "size", *_BITMAPS)
    )
    earliest, most_frequent = (
        min_by("x", struct(*order, *_PLACE)) for order in ([], [-col("n_copies")])
    )
    representatives = members.groupBy("word").agg(
        array(earliest, most_frequent).alias("leaders")
    )
    pairs = lookup(
        members,
        representatives.select("word", explode(array_distinct("leaders")).alias("y")),
        "word",
    )
    return _select_ordered_pairs(pairs.filter(_passes_prefilters(threshold)))


def _find_candidate_pairs(
    sets: DataFrame, known_duplicates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs that pass all filters, skipping those where both sets are in ``known_duplicates``.

    Unresolved sets are indexed by a shorter prefix, which is enough to match them against larger sets.
    A known duplicate is never on the probe side, so it is indexed by its full prefix.
    """
    flagged = sets.join(
        _broadcast_if_small(known_duplicates.withColumn("settled", lit(True))),
        "set_no",
        "left",
    )
    is_unresolved = col("settled").isNull()
    short_length = (
        col("size") - _ceil_multiply(col("size"), 2 * threshold / (1 + threshold)) + 1
    )
    max_overlap = least(col("x.size") - col("x.at"), col("y.size") - col("y.at"))
    filters = [
        col("x.word") == col("y.word"),
        _passes_prefilters(threshold),
        _meets_threshold(max_overlap, threshold),
    ]

    def build_postings(rows: DataFrame, prefix: Column, pass_no: int) -> DataFrame:
        words = rows.select(
            "set_no", *_BITMAPS, posexplode(prefix).alias("at", "word"), "size"
        )
        return words.filter(pmod("word", lit(JOIN_PASSES)) == pass_no)

    def run_join_pass(pass_no: int) -> DataFrame:
        probes = build_postings(flagged.filter(is_unresolved), col("prefix"), pass_no)
        index = build_postings(
            flagged,
            F.slice(
                "prefix", 1, when(is_unresolved, short_length).otherwise(col("size"))
            ),
            pass_no,
        )
        return materialize(
            _select_ordered_pairs(probes.alias("x").join(index.alias("y"), filters))
        )

    return reduce(DataFrame.union, map(run_join_pass, range(JOIN_PASSES)))


def _select_ordered_pairs(joined: DataFrame) -> DataFrame:
    """Select the set ids of ``x`` and ``y``, lower id first, and drop self-pairs."""
    x, y = col("x.set_no"), col("y.set_no")
    return joined.filter(x != y).select(
        least(x, y).alias("x_no"), greatest(x, y).alias("y_no")
    )


def _find_verified_duplicates(
    lines: DataFrame, sets: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify candidate pairs on their full word sets and return the ``set_no`` of the later set in each match."""
    pairs, metrics = materialize_measured(pairs.distinct(), n=count("*"))
    if not metrics["n"]:
        return pairs.select(col("x_no").alias("set_no"))
    set_ids = pairs.select(explode(array("x_no", "y_no")).alias("set_no")).distinct()
    set_ids, metrics = materialize_measured(set_ids, n=count("*"))
    positions = sets.select("set_no", *_PLACE).join(
        broadcast_if_small(set_ids, metrics["n"]), "set_no", "left_semi"
    )
    line = struct(
        struct(*_PLACE).alias("place"), F.size("words").alias("size"), "words"
    ).alias("line")
    full_sets = materialize(
        lines.join(broadcast_if_small(positions, metrics["n"]), _PLACE)
        .select("set_no", line)
        .distinct()
    )

    joined = lookup(
        lookup(pairs, full_sets.toDF("x_no", "x"), "x_no"),
        full_sets.toDF("y_no", "y"),
        "y_no",
    )
    later_set_no = (
        when(col("x.place") > col("y.place"), col("x_no"))
        .otherwise(col("y_no"))
        .alias("set_no")
    )
    overlap = F.size(array_intersect("x.words", "y.words"))
    return materialize(
        joined.filter(_meets_threshold(overlap, threshold))
        .select(later_set_no)
        .distinct()
    )


def _collect_removed_lines(lines: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """For each affected document, collect the line numbers that are in ``lines`` but not in ``retained_lines``."""
    removed_lines = lines.select(*_PLACE).join(retained_lines, _PLACE, "left_anti")
    removals = removed_lines.groupBy(*_DOCUMENT).agg(
        sort_array(collect_set("line_no")).alias("removed")
    )
    removals, metrics = materialize_measured(
        removals, rows=F.sum(1 + F.size("removed") / _NUMBERS_PER_ROW)
    )
    return broadcast_if_small(removals, metrics["rows"] or 0)


def _remove_lines(rows: DataFrame, text: str) -> DataFrame:
    """Return the original rows with the ``removed`` lines dropped from their text."""
    with_lines = rows.withColumn("lines", split("text", "\n"))
    n_lines = array_size("lines")
    kept_line_nos = array_except(sequence(lit(0), n_lines - 1), "removed")
    cleaned = coalesce(
        array_join(
            transform(kept_line_nos, lambda line_no: get("lines", line_no)), "\n"
        ),
        "text",
    )
    return unpack_struct(
        with_lines.withColumn("row", col("row").withField(text, cleaned)),
        "row",
        n_lines=coalesce(n_lines, lit(0)).cast("long"),
        removed_lines=coalesce("removed", array()),
    )


def _hash_slot(word_hash: Column) -> Column:
    """Map a word hash to a frequency table index. It is negative because Spark and Python agree on those indices."""
    return word_hash.bitwiseOR(-RARITY_SLOTS).cast("int")


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether sets ``x`` and ``y`` reach the Jaccard threshold given ``overlap`` shared words."""
    num, denom = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (num + denom)
        >= (col("x.size").cast("long") + col("y.size")) * num
    )


def _passes_prefilters(threshold: Fraction) -> Column:
    """Apply the bitmap and length filters. Each differing bit implies at least one word found in only one set."""
    num, denom = threshold.as_integer_ratio()
    all_xor = expr("x.all_bits ^ y.all_bits")
    half_xor = expr("coalesce(x.half_bits ^ y.half_bits, 0)")
    bit_distance = bit_count(half_xor) + bit_count(all_xor.bitwiseXOR(half_xor))
    passes_bitmap = bit_distance * (denom + num) <= (
        col("x.size").cast("long") + col("y.size")
    ) * (denom - num)
    return passes_bitmap & _meets_threshold(least("x.size", "y.size"), threshold)


def _ceil_multiply(size: Column, ratio: Fraction) -> Column:
    return ceil(size.cast("long") * ratio.numerator / ratio.denominator).cast("int")


def _broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Mark an already materialized DataFrame for broadcast if its row count is small enough."""
    return broadcast_if_small(narrow_df, narrow_df.count())
